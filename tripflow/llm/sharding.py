"""Shards of even row counts that keep linked documents together, by balanced label propagation.

Documents start in shards dealt by their id, so links between them are cut. All
members of a group are neighbours of each other: the group is a hub that holds
one row with its members' shards, so links cost one row per member however large
a group is. In each round, every group that is still scattered asks for the
shard where most of its members are, among those that have room for it. A shard
takes in the larger groups first, up to its quota. A group refused once finds no
room in that shard later, so there are at most as many rounds as shards. Groups
larger than a shard are split over whole shards before the first round, and
those that fit nowhere after the last one, fewer than there are shards, over
what is free. Unlinked documents then fill the quotas, which makes row counts
differ by one at most. Row numbers inside a shard come from counts of hash
buckets, so no shard is gathered in one task.

Nulls: a NULL text has no bytes and counts as equal to an empty one. Rows with
equal doc_id are separate rows of equal standing. Extra columns are kept by
``balanced_shards`` as long as they don't start with an underscore.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm import tables

SHARDS = 16
# Rows per bucket within which row numbers are sorted out by one task.
BUCKET_ROWS = 50_000
# What a group asks for that no shard has room for.
NOWHERE = -1
PIECES = T.ArrayType(T.StructType([T.StructField("until", T.LongType()), T.StructField("shard", T.IntegerType())]))


def split_up(size: int, room: list[int]) -> list[tuple[int, int]]:
    """Deal ``size`` rows to the shards with most room, which shrinks: (number of the first row beyond the piece, shard)."""
    pieces, dealt = [], 0
    while dealt < size:
        shard = max(range(len(room)), key=lambda s: room[s])
        piece = min(room[shard], size - dealt)
        room[shard] -= piece
        dealt += piece
        pieces.append((dealt, shard))
    return pieces


def taken_in(asking: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """How many groups of each (size, shard asked for) get their wish, larger ones first; ``room`` shrinks."""
    taken = {}
    for size, shard in sorted(asking, reverse=True):
        taken[size, shard] = min(asking[size, shard], room[shard] // size)
        room[shard] -= taken[size, shard] * size
    return taken


def with_pieces(groups: DataFrame, room: list[int]) -> DataFrame:
    """``_group`` and ``_pieces`` of groups that fit in no shard, of which there are fewer than two for each shard."""
    split = [(r[0], split_up(r[1], room)) for r in groups.orderBy(F.desc("_size"), "_group").select("_group", "_size").collect()]
    schema = T.StructType([groups.schema["_group"], T.StructField("_pieces", PIECES)])
    return groups.sparkSession.createDataFrame(split, schema)


def propagated(groups: DataFrame, room: list[int]) -> Iterator[DataFrame]:
    """One table per round: ``_group`` and ``_pieces`` of the groups that moved into one shard; ``room`` shrinks.

    ``groups`` has ``_group``, ``_size`` and ``_votes``: an array of (members, -shard). What still fits nowhere comes last.
    """
    scattered = groups
    while True:
        free = F.array(*[F.lit(n) for n in room])
        voted = F.array_max(F.filter("_votes", lambda v: F.get(free, -v["shard"]) >= F.col("_size")))["shard"]
        # Without a member in a shard with room, any such shard will do: groups spread over them by their hash.
        fitting = F.filter(F.array(*[F.lit(s) for s in range(len(room))]), lambda s: F.get(free, s) >= F.col("_size"))
        any_fitting = F.get(fitting, F.pmod(F.xxhash64("_group"), F.greatest(F.size(fitting), F.lit(1))).cast("int"))
        asking = scattered.withColumn("_wanted", F.coalesce(-voted, any_fitting, F.lit(NOWHERE)))
        # One row per size and shard: distinct sizes grow with the root of the row count.
        wishes = {(r[0], r[1]): r[2] for r in asking.groupBy("_size", "_wanted").count().collect()}
        total, wishes = sum(wishes.values()), {wish: n for wish, n in wishes.items() if wish[1] != NOWHERE}
        if not wishes:
            if total:
                yield with_pieces(scattered, room)
            return
        taken = [(*wish, n) for wish, n in taken_in(wishes, room).items()]
        taken = groups.sparkSession.createDataFrame(taken, "_size long, _wanted int, _taken long")
        asking = asking.join(F.broadcast(taken), ["_size", "_wanted"], "left")
        wish = F.struct("_size", "_wanted")
        asking = numbered(asking.withColumns({"_wish": wish, "_key": F.col("_group")}), "_wish", [F.col("_group")], total, F.lit(1))
        asking = tables.saved(asking.withColumn("_moves", F.coalesce(F.col("_slot") < F.col("_taken"), F.lit(False))), "shard-round")
        home = F.array(F.struct(F.col("_size").alias("until"), F.col("_wanted").alias("shard")))
        yield asking.where("_moves").select("_group", home.alias("_pieces"))
        scattered = asking.where("not _moves").select(*groups.columns)


def gathered(rows: DataFrame, quotas: list[int]) -> DataFrame:
    """Rows with ``_group``, ``_key``, ``_size`` and ``_shard``: groups gather in one shard each, within quotas, as far as they fit."""
    members = rows.where(F.col("_group").isNotNull())
    votes = members.groupBy("_group", "_size", "_shard").agg(F.count(F.lit(1)).alias("members"))
    vote = F.struct("members", (-F.col("_shard")).alias("shard"))
    groups = tables.saved(votes.groupBy("_group", "_size").agg(F.collect_list(vote).alias("_votes")), "groups")
    room, most = list(quotas), max(quotas)
    homes = with_pieces(groups.where(F.col("_size") > most), room)
    for moved in propagated(groups.where(F.col("_size") <= most), room):
        homes = homes.unionByName(moved)
    rows = tables.saved(rows.join(homes, "_group", "left"), "shard-labels")

    split = F.coalesce(F.size("_pieces") > 1, F.lit(False))
    whole = rows.where(~split).withColumn("_shard", F.coalesce(F.get("_pieces", F.lit(0))["shard"], "_shard"))
    parts = numbered(rows.where(split), "_group", [F.col("_key")], sum(quotas), F.col("_size"))
    piece = F.get(F.filter("_pieces", lambda p: p["until"] > F.col("_slot")), F.lit(0))
    return whole.unionByName(parts.withColumn("_shard", piece["shard"]).drop("_slot")).drop("_pieces")


def numbered(rows: DataFrame, part: str, order: list[Column], total: int, size: Column) -> DataFrame:
    """Add ``_slot``, gapless from 0 within ``part``: linked rows first, group by group. ``size`` is that of a row's group."""
    buckets = max(1, total // BUCKET_ROWS)
    linked = F.col("_group").isNotNull()
    rows = rows.withColumn(
        "_bucket", F.when(linked, F.pmod(F.xxhash64("_group"), F.lit(buckets))).otherwise(buckets + F.pmod(F.xxhash64("_key"), F.lit(buckets)))
    )
    # A group larger than a bucket has a number of its own and is dealt out once more, in proportion to its size.
    large = linked & (size > BUCKET_ROWS)
    deals = F.floor(size / BUCKET_ROWS) + 1
    rows = rows.withColumn("_deal", F.when(large, F.struct(F.xxhash64("_group").alias("of"), F.pmod(F.xxhash64("_key", F.lit(1)), deals).alias("n"))))
    rows = rows.withColumn("_deal", F.coalesce("_deal", F.struct(F.lit(0).cast("bigint").alias("of"), F.lit(0).cast("bigint").alias("n"))))
    counts = rows.groupBy(part, "_bucket", "_deal").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(part).orderBy("_bucket", "_deal").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy(part, "_bucket", "_deal").orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(within)).join(counts, [part, "_bucket", "_deal"]).withColumn(
        "_slot", F.col("_before") + F.col("_rank") - 1
    ).drop("_rank", "_before", "_bucket", "_deal")


def balanced_shards(docs: DataFrame, group: Column, key: Column, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot``. ``group`` links rows (NULL: none); ``key`` orders rows of a group."""
    rows = docs.withColumns({"_group": group, "_key": key})
    sizes = rows.where("_group is not null").groupBy("_group").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    rows = rows.join(sizes, "_group", "left").withColumn("_group", F.when(F.col("_size").isNotNull(), F.col("_group")))
    rows = tables.saved(rows.withColumn("_shard", F.pmod(F.xxhash64("_key"), F.lit(shards)).cast("int")), "shard-rows")
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    rows = gathered(rows, quotas)
    rows = tables.saved(numbered(rows, "_shard", [F.col("_group"), F.col("_key")], total, F.col("_size")), "shard-slots")

    # One row per shard: its count, and so how many rows it has too many or too few.
    have = {r[0]: r[1] for r in rows.groupBy("_shard").count().collect()}
    quota = F.get(F.array(*[F.lit(q) for q in quotas]), F.col("_shard"))
    surplus_before, free, n_surplus = [], [], 0
    for s, q in enumerate(quotas):
        surplus_before.append(n_surplus)
        n_surplus += max(0, have.get(s, 0) - q)
        free += [(s, have.get(s, 0), q - have.get(s, 0))] if have.get(s, 0) < q else []
    index = F.get(F.array(*[F.lit(n) for n in surplus_before]), F.col("_shard")) + F.col("_slot") - quota
    shard, slot, start = F.col("_shard"), F.col("_slot"), 0
    for s, first, room in free:
        here = (F.col("_slot") >= quota) & (index >= start) & (index < start + room)
        shard, slot = F.when(here, F.lit(s)).otherwise(shard), F.when(here, index - start + first).otherwise(slot)
        start += room
    return rows.select(*docs.columns, shard.cast("int").alias("shard"), slot.cast("bigint").alias("slot"))


def document_shards_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; documents of equal text are linked."""
    text = F.coalesce("text", F.lit(""))
    docs = tables.documents(spark, tables_dir, "doc_id", "text").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).cast("bigint").alias("text_crc32"),
        F.md5(text).alias("text_md5"),
    )
    placed = balanced_shards(docs, F.col("text_md5"), F.coalesce("doc_id", F.lit(-1)))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
