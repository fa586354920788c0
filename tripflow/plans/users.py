"""User-table jobs: the current record per user, rebuilt at once or merged batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.text import java_trim, to_int_or_null
from tripflow.operators.bloom import bloom_probe, removable_keys
from tripflow.operators.qa import qa_records
from tripflow.operators.users import USER_COLUMNS, latest_versions, user_versions
from tripflow.runtime import new_work_dir, written
from tripflow.sources import tables
from tripflow.sources.ledger import LedgerTable

# Users not seen for longer than this have lapsed.
ACTIVE_DAYS = 90
ACTIVE_FILTER_FPP = 0.01


def latest_user_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_versions(user_versions(tables.user_lines(spark, tables_dir)))


def user_posts(comments: DataFrame, records: DataFrame) -> DataFrame:
    """Distinct (user_id, kind, post_id) of comment lines and question/answer records."""
    fields = F.split("line", "\t", -1)
    user, comment = (to_int_or_null(java_trim(F.get(fields, i)), "bigint") for i in (0, 1))
    written = comments.select(user.alias("user_id"), F.lit("comment").alias("kind"), comment.alias("post_id"))
    asked = F.struct(F.col("asker_id").alias("user_id"), F.lit("question").alias("kind"), F.col("question_id").alias("post_id"))
    answered = F.struct(F.col("answerer_id").alias("user_id"), F.lit("answer").alias("kind"), F.col("answer_id").alias("post_id"))
    posts = written.unionByName(records.select(F.inline(F.array(asked, answered))))
    return posts.where("user_id is not null and post_id is not null").distinct()


def user_activity_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current record of every user with the number of comments, questions and answers they posted."""
    posts = user_posts(tables.comment_lines(spark, tables_dir), qa_records(tables.qa_lines(spark, tables_dir)))
    kinds = {"n_comments": "comment", "n_questions": "question", "n_answers": "answer"}
    counts = posts.groupBy("user_id").agg(*[F.count(F.when(F.col("kind") == k, 1)).alias(n) for n, k in kinds.items()])
    users = latest_user_records_query(spark, tables_dir).select("user_id", "display_name", "reputation")
    return users.join(counts, "user_id", "left").fillna(0, list(kinds))


class UserTable:
    """A user table kept current by merging batches of user lines, newest version per user winning.

    A merge writes the winners of its own batch and nothing else; reading picks
    each user's winner among them. The ledger makes merging a batch twice change
    nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = LedgerTable(spark, path, mode="append")

    def current(self) -> DataFrame | None:
        versions = self.table.read()
        return None if versions is None else latest_versions(versions)

    def merge(self, batch_id: str, batch_lines: DataFrame) -> bool:
        """Merge one batch; returns False when the batch had already been merged."""
        if self.table.has_batch(batch_id):
            return False
        return self.table.commit(batch_id, latest_versions(user_versions(batch_lines)))


def line_id_batches(lines: DataFrame, n_batches: int) -> list[tuple[str, DataFrame]]:
    """Split lines into ``n_batches`` consecutive line_id ranges, in ascending order."""
    bounds = lines.agg(F.min("line_id").alias("lo"), F.max("line_id").alias("hi")).first()
    if bounds.lo is None:
        return []
    width = max(1, -(-(bounds.hi - bounds.lo + 1) // n_batches))
    out = []
    for i in range(n_batches):
        lo = bounds.lo + i * width
        out.append((f"line_id:{lo}-{lo + width - 1}", lines.where(F.col("line_id").between(lo, lo + width - 1))))
    return out


def user_records_upsert_query(spark: SparkSession, tables_dir: str, n_batches: int = 4) -> DataFrame:
    """Merge the user dump into a fresh user table in line_id batches (each merged twice) and read it back."""
    table = UserTable(spark, new_work_dir(spark, "user-table"))
    for batch_id, batch in line_id_batches(tables.user_lines(spark, tables_dir), n_batches):
        table.merge(batch_id, batch)
        table.merge(batch_id, batch)
    current = table.current()
    if current is None:
        return user_versions(tables.user_lines(spark, tables_dir)).select(*USER_COLUMNS).limit(0)
    return current.select(*USER_COLUMNS)


def removable_key_filter_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment lines that may be by an active user, by a filter of user ids that lapsed users were removed from.

    A user lapses when last seen ``ACTIVE_DAYS`` before the latest sign of any user. The filter is changed in
    place, not built anew, as a daily job would do it. No comment by an active user is missing.
    """
    users = latest_user_records_query(spark, tables_dir).select("user_id", "last_seen")
    users = written(users, "last-seen")
    lapsed = F.lit(users.agg(F.max("last_seen")).first()[0]) - F.make_dt_interval(days=F.lit(ACTIVE_DAYS))
    known = removable_keys(spark, users.count(), ACTIVE_FILTER_FPP).added(users, ["user_id"])
    active = known.removed(users.where(F.col("last_seen") < lapsed), ["user_id"])
    user = to_int_or_null(java_trim(F.get(F.split("line", "\t", -1), 0)), "bigint")
    comments = tables.comment_lines(spark, tables_dir).select("line_id", user.alias("user_id"), "line")
    return bloom_probe(comments, active.as_bloom(), ["user_id"])


LATEST_USER_RECORDS_SQL = r"""
WITH s AS (SELECT line, string_split(line, chr(9)) AS f FROM user_lines),
t AS (
  SELECT line, len(f) AS nf, f[2] AS display_name,
    regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t0,
    regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t2,
    regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t4
  FROM s
), v AS (
  SELECT line, display_name,
    CASE WHEN regexp_full_match(t0, '[+-]?[0-9]+') THEN TRY_CAST(t0 AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(t2, '[+-]?[0-9]+') THEN TRY_CAST(t2 AS INTEGER) END AS reputation,
    CASE WHEN regexp_full_match(t4, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN CAST(try_strptime(t4, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS last_seen,
    nf
  FROM t
)
SELECT user_id, arg_max(display_name, (last_seen, line)) AS display_name, arg_max(reputation, (last_seen, line)) AS reputation,
  max(last_seen) AS last_seen, arg_max(line, (last_seen, line)) AS line
FROM v WHERE nf >= 5 AND user_id IS NOT NULL AND last_seen IS NOT NULL GROUP BY user_id
"""

USER_RECORDS_UPSERT_SQL = LATEST_USER_RECORDS_SQL
