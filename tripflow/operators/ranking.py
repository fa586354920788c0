"""Ranks in a graph of votes, where a vote of a well-ranked user counts for more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.runtime import cut_lineage

DAMPING = 0.85
# Greatest relative error of a rank.
PRECISION = 0.005


def ranks(votes: DataFrame, damping: float = DAMPING, precision: float = PRECISION) -> DataFrame:
    """PageRank over (voter, candidate, n): one row per ``user`` with ``n_votes`` received and ``rank``.

    Every user starts with a score of 1 and hands the damped part of what it
    receives on to its candidates, by their shares of its votes. A user without
    votes of its own would deal its part out evenly, which adds the same
    constant to all users and so drops out when the scores are scaled to sum
    to 1. Rounds end when all that is still on its way, even if one user got
    it, would change no score by more than ``precision``.
    """
    cast = votes.groupBy("voter").agg(F.sum("n").alias("cast"))
    shares = cut_lineage(votes.join(cast, "voter").select("voter", "candidate", "n", (damping * F.col("n") / F.col("cast")).alias("share")))
    received = shares.groupBy(F.col("candidate").alias("user")).agg(F.sum("n").alias("n_votes"))
    voters = shares.select(F.col("voter").alias("user"), F.lit(0).cast("bigint").alias("n_votes"))
    users = cut_lineage(received.unionByName(voters).groupBy("user").agg(F.sum("n_votes").alias("n_votes")))

    moving = users.select("user", F.lit(1.0).alias("score"))
    scores, total = moving, float(users.count())
    left = total
    while left * damping / (1 - damping) > precision:
        sent = moving.join(shares, moving["user"] == shares["voter"])
        moving = cut_lineage(sent.groupBy(F.col("candidate").alias("user")).agg(F.sum(F.col("score") * F.col("share")).alias("score")))
        left = moving.agg(F.sum("score")).first()[0] or 0.0
        total += left
        scores = scores.unionByName(moving)
    scores = scores.groupBy("user").agg((F.sum("score") / F.lit(total or 1.0)).alias("rank"))
    return users.join(scores, "user")
