"""How many intervals of a key overlap at most, and since when: a sweep over starts and ends.

Changes are summed up by key and moment while they are read. Each hour of a key
is then swept on its own, starting from the sum of all hours before it, so a
group never has more rows than an hour has moments, however many intervals a
key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.functions.time import wall_clock_hour
from tripflow.runtime import written


def peak_overlap(intervals: DataFrame, start: str, end: str, key: str, everything: str | None = None) -> DataFrame:
    """(key, peak, peak_at): the most intervals under way at once, and the first moment with so many.

    An interval runs from ``start`` up to, but not including, ``end``, both to
    the second; those that end before they start, or at once, don't count. With
    ``everything``, one more row of that name tells the peak over all keys.
    """
    step = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("step"))
    changes = intervals.where(F.col(start) < F.col(end)).select(key, F.inline(F.array(step(start, 1), step(end, -1))))
    changes = written(changes.groupBy(key, "at").agg(F.sum("step").alias("step")), "changes")
    if everything is not None:
        total = changes.groupBy("at").agg(F.sum("step").alias("step"))
        changes = changes.unionByName(total.select(F.lit(everything).alias(key), "at", "step"))
    changes = changes.withColumn("hour", wall_clock_hour(F.col("at")))

    hours = changes.groupBy(key, "hour").agg(F.sum("step").alias("change"))
    before = F.sum("change").over(Window.partitionBy(key).orderBy("hour")) - F.col("change")
    swept = changes.join(hours.select(key, "hour", before.alias("before")), [key, "hour"])
    running = F.col("before") + F.sum("step").over(Window.partitionBy(key, "hour").orderBy("at"))
    swept = swept.select(key, "at", running.alias("running"))
    peak = swept.groupBy(key).agg(F.min(F.struct((-F.col("running")).alias("less"), "at")).alias("peak"))
    return peak.select(key, (-F.col("peak.less")).alias("peak"), F.col("peak.at").alias("peak_at"))
