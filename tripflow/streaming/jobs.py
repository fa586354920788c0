"""Streaming jobs.  Each ``start_*`` function starts a query over a stream of raw lines.

Arguments common to all: ``out_path`` (the sink) and ``checkpoint`` (progress
and state, in a folder shared by the cluster).  ``available_now`` processes
what has landed and stops; otherwise the query keeps running every
``interval``.  Result readers (``read_*``) turn a sink into the current table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.time import instant_wall_clock, wall_clock_hour, wall_clock_instant
from tripflow.operators.aggregate import top_distinct_counts
from tripflow.operators.joins import join_keyed, keyed
from tripflow.operators.trips import RECORD_COLUMNS, with_trip_parts
from tripflow.sources.ledger import LedgerTable

WINDOW = "1 hour"
DEFAULT_LATENESS = "2 hours"


def _writer(df: DataFrame, checkpoint: str, available_now: bool, interval: str, name: str | None):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)


def _append_files(df: DataFrame, out_path: str, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    """Exactly-once Parquet file sink: only files listed in its commit log are ever read back."""
    return _writer(df, checkpoint, available_now, interval, None).outputMode("append").format("parquet").start(out_path)


def _changelog(out_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch body committing each micro-batch's updated rows under its batch id."""
    log = None

    def commit(batch: DataFrame, batch_id: int) -> None:
        nonlocal log
        if log is None:
            log = LedgerTable(batch.sparkSession, out_path, mode="append")
        log.commit(str(batch_id), batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")))

    return commit


def read_changelog(spark: SparkSession, out_path: str, keys: list[str]) -> DataFrame | None:
    """The current table of an update-mode changelog: each key's row from its latest batch."""
    rows = LedgerTable(spark, out_path, mode="append").read()
    if rows is None:
        return None
    latest = rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, [*keys, "batch_id"]).drop("batch_id")


def _update_changelog(df: DataFrame, out_path: str, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    return _writer(df, checkpoint, available_now, interval, None).outputMode("update").foreachBatch(_changelog(out_path)).start()


def parsed_trips(lines: DataFrame) -> DataFrame:
    """Every arriving line with its trip parts and quarantine reason (see ``with_trip_parts``)."""
    return with_trip_parts(lines)


def start_trips_per_cell(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Running trip counts per cell; state lives in the checkpoint, updated rows go to a changelog."""
    trips = parsed_trips(lines).where("is_record").where(F.col("cell").isNotNull())
    counts = trips.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    return _update_changelog(counts, out_path, checkpoint, available_now, interval)


def start_place_hourly_profile(lines: DataFrame, places: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Live (place, hour12) counts: a stream-static join with the (broadcast) place cells."""
    trips = parsed_trips(lines).where("is_record").where(F.col("pickup_ts").isNotNull() & F.col("cell").isNotNull())
    tagged = trips.join(F.broadcast(places.select("place", "cell")), "cell")
    counts = tagged.groupBy("place", F.col("hour12").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    return _update_changelog(counts, out_path, checkpoint, available_now, interval)


def start_slot_filtered_lines(lines: DataFrame, slot_days: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Pass through raw lines on the slot set's weekdays (hour ignored), each line judged by itself."""
    trips = parsed_trips(lines).where("is_record").where(F.col("pickup_ts").isNotNull())
    kept = trips.join(F.broadcast(slot_days.select("dow")), "dow", "left_semi").select("line_id", "line")
    return _append_files(kept, out_path, checkpoint, available_now, interval)


def start_trip_rejects(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    rejects = parsed_trips(lines).where(F.col("reason").isNotNull()).select("line_id", "file", "line", "reason")
    return _append_files(rejects, out_path, checkpoint, available_now, interval)


def start_trip_dedup(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Emit the first arrival of each exact line text; later copies are dropped however late.

    Within a micro-batch the first copy is chosen by (received_at, line_id). The
    streaming state knows in which micro-batch a line was first and last seen, so
    no earlier output is read again; it grows with the number of distinct lines.
    """
    out = None
    # The same for all rows of a micro-batch, also when it is repeated after a failure.
    timed = lines.select("line", F.struct("received_at", "line_id", "file").alias("f"), F.current_timestamp().alias("batch_time"))
    seen = timed.groupBy("line").agg(F.min("f").alias("f"), F.min("batch_time").alias("first_seen"), F.max("batch_time").alias("last_seen"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        nonlocal out
        if out is None:
            out = LedgerTable(batch.sparkSession, out_path, mode="append")
        fresh = batch.where("first_seen = last_seen")
        out.commit(str(batch_id), fresh.select("line", "f.line_id", "f.file", "f.received_at"))

    return _writer(seen, checkpoint, available_now, interval, None).outputMode("update").foreachBatch(emit).start()


def start_windowed_cell_counts(lines: DataFrame, out_path: str, checkpoint: str, lateness: str = DEFAULT_LATENESS, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Trips per cell in hourly pickup windows; a window closes once pickups ``lateness`` past it have arrived.

    Lines arriving after their window closed are dropped by the watermark;
    closed windows are appended once, so the sink is final. A pickup dated later
    than the line arrived is wrong and left out: it would close all windows
    before it. ``window_start`` and ``window_end`` are wall-clock times.
    """
    trips = parsed_trips(lines).where("is_record").where(F.col("pickup_ts").isNotNull() & F.col("cell").isNotNull())
    counts = (
        trips.where("pickup_ts <= received_at").select(wall_clock_instant(F.col("pickup_ts")).alias("event_time"), "cell")
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", WINDOW).alias("w"), "cell")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            instant_wall_clock(F.col("w.start")).alias("window_start"), instant_wall_clock(F.col("w.end")).alias("window_end"), "cell", "n"
        )
    )
    return _append_files(counts, out_path, checkpoint, available_now, interval)


def start_busiest_cells(lines: DataFrame, out_path: str, checkpoint: str, k: int = 5, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Per-cell counts kept as streaming state; after each micro-batch the current top rows are published.

    ``out_path/top`` holds one committed ranking per micro-batch (the latest is
    current). It comes from the state alone, so no earlier output is read again.
    """
    trips = parsed_trips(lines).where("is_record").where(F.col("cell").isNotNull())
    counts = trips.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    ranking = None

    def publish(batch: DataFrame, batch_id: int) -> None:
        nonlocal ranking
        if ranking is None:
            ranking = LedgerTable(batch.sparkSession, f"{out_path}/top", mode="snapshot")
        ranking.commit(str(batch_id), top_distinct_counts(batch, "cell", k))

    return _writer(counts, checkpoint, available_now, interval, None).outputMode("complete").foreachBatch(publish).start()


def read_busiest_cells(spark: SparkSession, out_path: str) -> DataFrame | None:
    return LedgerTable(spark, f"{out_path}/top", mode="snapshot").read()


def start_comment_user_join(comments: DataFrame, users: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Pair each arriving comment line with every user line of equal first-tab-field key, committed per micro-batch.

    A key that makes very many pairs is spread over tasks, as in the batch join.
    """
    out = None

    def pair(batch: DataFrame, batch_id: int) -> None:
        nonlocal out
        if out is None:
            out = LedgerTable(batch.sparkSession, out_path, mode="append")
        out.commit(str(batch_id), join_keyed(keyed(users), keyed(batch)).select("left_line", "right_line"))

    return _writer(comments, checkpoint, available_now, interval, None).foreachBatch(pair).start()


def read_comment_user_join(spark: SparkSession, out_path: str) -> DataFrame | None:
    return LedgerTable(spark, out_path, mode="append").read()


def start_arrivals_per_hour(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Lines received and lines quarantined per hour of arrival."""
    parts = parsed_trips(lines)
    counts = parts.groupBy(wall_clock_hour(F.col("received_at")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.col("reason")).alias("n_rejected")
    )
    return _update_changelog(counts, out_path, checkpoint, available_now, interval)


def start_trip_ingest(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Typed rows to ``out_path/trips`` and quarantined lines to ``out_path/quarantine``, both committed per batch."""

    tables: dict[str, LedgerTable] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not tables:
            tables["trips"] = LedgerTable(spark, f"{out_path}/trips", mode="append")
            tables["quarantine"] = LedgerTable(spark, f"{out_path}/quarantine", mode="append")
        parts = parsed_trips(batch)
        tables["quarantine"].commit(str(batch_id), parts.where(F.col("reason").isNotNull()).select("line_id", "file", "line", "reason"))
        tables["trips"].commit(str(batch_id), parts.where("is_record").select("line_id", *RECORD_COLUMNS))

    return _writer(lines, checkpoint, available_now, interval, None).foreachBatch(write).start()
