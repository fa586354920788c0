"""Places from stored geocoding replies, and their grid cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.functions.geo import pad_coordinate
from tripflow.functions.text import DECIMAL_PATTERN, java_trim

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_json(body: Column) -> Column:
    """Whether the whole text is one JSON value.

    Readers ignore what follows a value. So the text must be the only element of
    an array and also the only member of an object: text after the value that
    closes one of them early breaks the other.
    """
    element = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", _STRICT)
    member = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "map<string,string>", _STRICT)
    return F.coalesce((F.size(element) == 1) & (F.size(member) == 1), F.lit(False))


def _coordinate(name: str) -> Column:
    """A member of the first result's location as written in ``body``.

    JSON readers turn the number 40.758000 into 40.758, so its text is taken
    from the body itself when it stands for the same number.
    """
    value = F.get_json_object("body", f"$.results[0].geometry.location.{name}")
    written = F.regexp_extract("body", rf'"location"\s*:\s*\{{[^{{}}]*"{name}"\s*:\s*([-0-9][-+0-9.eE]*)', 1)
    return F.when(written.try_cast("double") == value.try_cast("double"), written).otherwise(value)


def normalize_place(name: Column) -> Column:
    """Place names compare trimmed and lower-cased."""
    return F.lower(java_trim(name))


def with_reply_parts(responses: DataFrame) -> DataFrame:
    """Add place_key, lat, lon (coordinate text without JSON quotes) and the first reject reason.

    Reasons: empty_place, not_json, no_results (results missing, not an array
    or empty), no_location (first result lacks a numeric lat or lng).
    """
    n_results = F.json_array_length(F.get_json_object("body", "$.results"))
    staged = responses.select(
        "*",
        normalize_place(F.col("place")).alias("place_key"),
        (~_is_json(F.col("body"))).alias("__not_json"),
        F.coalesce(n_results, F.lit(0)).alias("__n_results"),
        _coordinate("lat").alias("lat"),
        _coordinate("lng").alias("lon"),
    )
    numeric = F.col("lat").rlike(DECIMAL_PATTERN) & F.col("lon").rlike(DECIMAL_PATTERN)
    reason = (
        F.when(F.col("place_key") == "", "empty_place")
        .when(F.col("__not_json"), "not_json")
        .when(F.col("__n_results") == 0, "no_results")
        .when(~F.coalesce(numeric, F.lit(False)), "no_location")
    )
    return staged.withColumn("reason", reason).drop("__not_json", "__n_results")


def _reply_cell(lat: Column, lon: Column) -> Column:
    return F.concat(pad_coordinate(lat), F.lit(","), pad_coordinate(lon))


def place_cells(responses: DataFrame) -> DataFrame:
    """One row per place with a usable reply: its latest usable reply and grid cell.

    Latest is by fetched_at, then response_id.  The pick is a ``max`` over a
    struct, which Spark aggregates partially per task before the shuffle.
    """
    usable = with_reply_parts(responses).where(F.col("reason").isNull())
    latest = F.max(F.struct("fetched_at", "response_id", "lat", "lon"))
    picked = usable.groupBy("place_key").agg(latest.alias("__r"))
    return picked.select(
        F.col("place_key").alias("place"),
        F.col("__r.response_id").alias("response_id"),
        F.col("__r.lat").alias("lat"),
        F.col("__r.lon").alias("lon"),
        _reply_cell(F.col("__r.lat"), F.col("__r.lon")).alias("cell"),
    )


def replies_in_force(responses: DataFrame) -> DataFrame:
    """(place, response_id, cell, valid_from, valid_to): when each usable reply held.

    A reply holds from when it was fetched until the place's next usable one; the
    last has no end. Of replies fetched at the same moment the greatest id holds.
    """
    usable = with_reply_parts(responses).where(F.col("reason").isNull())
    following = F.lead("fetched_at").over(Window.partitionBy("place_key").orderBy("fetched_at", "response_id"))
    replies = usable.select(
        F.col("place_key").alias("place"), "response_id", _reply_cell(F.col("lat"), F.col("lon")).alias("cell"),
        F.col("fetched_at").alias("valid_from"), following.alias("valid_to"),
    )
    return replies.where("valid_to is null or valid_from < valid_to")


def with_reply_in_force(rows: DataFrame, replies: DataFrame, at: str) -> DataFrame:
    """Pair rows with the places whose cell, at the time ``at``, was the row's cell.

    Replies with an end are looked up by cell and day, so that a place looked up
    very often doesn't make a row meet its whole history; those without one, at
    most one for each place, by cell alone.
    """
    no_day = F.lit(None).cast("date")
    days = F.when(F.col("valid_to").isNull(), F.array(no_day)).otherwise(F.sequence(F.to_date("valid_from"), F.to_date("valid_to")))
    replies = replies.select("*", F.explode(days).alias("__day")).withColumnRenamed("cell", "__cell")
    rows = rows.select("*", F.explode(F.array(F.to_date(at), no_day)).alias("__at_day"))
    in_force = (F.col(at) >= F.col("valid_from")) & F.coalesce(F.col(at) < F.col("valid_to"), F.lit(True))
    same = (F.col("cell") == F.col("__cell")) & F.col("__at_day").eqNullSafe(F.col("__day"))
    return rows.join(replies, same & in_force).drop("__cell", "__day", "__at_day", "valid_from", "valid_to")


def geocode_rejects(responses: DataFrame) -> DataFrame:
    """Replies that yield no place cell, with the first reason that applies."""
    return with_reply_parts(responses).where(F.col("reason").isNotNull()).select("response_id", "place", "reason")
