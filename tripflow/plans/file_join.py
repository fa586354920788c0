"""File-join jobs over the user dump (left) and the comment dump (right), keyed by first tab field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.aggregate import count_by
from tripflow.operators.bloom import bloom_probe, build_bloom
from tripflow.operators.joins import join_keyed, key_faults, keyed
from tripflow.operators.qa import with_qa_parts
from tripflow.operators.typos import one_edit_apart
from tripflow.runtime import written
from tripflow.sources import tables
from tripflow.sources.sinks import write_tab_lines
from tripflow.sources.text import scan_keyed, scan_lines

# Target false-positive rate of the user-key filter, well inside the 10% budget.
USER_FILTER_FPP = 0.01


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed(tables.user_lines(spark, tables_dir))


def _comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed(tables.comment_lines(spark, tables_dir))


def keyed_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of both join inputs with its exact first-tab-field key."""
    left = _users(spark, tables_dir).select(F.lit("left").alias("side"), "line_id", "key", "line")
    right = _comments(spark, tables_dir).select(F.lit("right").alias("side"), "line_id", "key", "line")
    return left.unionByName(right)


def keyed_line_faults_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    left = key_faults(tables.user_lines(spark, tables_dir), "left")
    right = key_faults(tables.comment_lines(spark, tables_dir), "right")
    return left.unionByName(right)


def join_files(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    """The user/comment join of type ``how`` with its key, for writing in key order."""
    return join_keyed(_users(spark, tables_dir), _comments(spark, tables_dir), how)


def join_files_inner_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_files(spark, tables_dir, "inner").select("left_line", "right_line")


def join_files_left_outer_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_files(spark, tables_dir, "leftouter").select("left_line", "right_line")


def join_files_right_outer_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_files(spark, tables_dir, "rightouter").select("left_line", "right_line")


def join_files_full_outer_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_files(spark, tables_dir, "fullouter").select("left_line", "right_line")


def join_files_symmetric_anti_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_files(spark, tables_dir, "anti").select("left_line", "right_line")


def write_joined(joined: DataFrame, out_path: str) -> None:
    """``left TAB right`` lines in bytewise key order; a missing side is an empty field.

    Sorting on (key, left, right) lets the range partitioner split one hot key
    over several output files instead of one task.
    """
    write_tab_lines(joined, out_path, ["left_line", "right_line"], order_by=["key", "left_line", "right_line"])


def run_join_text_files(spark: SparkSession, left_paths, right_paths, out_path: str, how: str = "inner") -> None:
    """Join two text inputs on their first tab field and write the result (refuses an existing folder)."""
    write_joined(join_keyed(scan_keyed(spark, left_paths), scan_keyed(spark, right_paths), how), out_path)


def run_join_files(spark: SparkSession, tables_dir: str, out_path: str, how: str = "inner") -> None:
    write_joined(join_files(spark, tables_dir, how), out_path)


def join_pairs_per_key_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shared key: left lines, right lines and the pairs they make, to size skewed keys."""
    left = count_by(_users(spark, tables_dir), "key", name="n_left")
    right = count_by(_comments(spark, tables_dir), "key", name="n_right")
    return left.join(right, "key").select("key", "n_left", "n_right", (F.col("n_left") * F.col("n_right")).alias("n_pairs"))


def comments_per_user_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    left = count_by(_users(spark, tables_dir), "key", name="n_user_lines")
    right = count_by(_comments(spark, tables_dir), "key", name="n_comments")
    joined = left.join(right, "key", "left")
    return joined.select("key", "n_user_lines", F.coalesce("n_comments", F.lit(0)).alias("n_comments"))


def unmatched_keys_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys on only one side of the join, with that side's line count (aggregated before joining)."""
    left = count_by(_users(spark, tables_dir), "key", name="n_left")
    right = count_by(_comments(spark, tables_dir), "key", name="n_right")
    both = left.join(right, "key", "full")
    one_sided = both.where(F.col("n_left").isNull() | F.col("n_right").isNull())
    return one_sided.select(
        "key",
        F.when(F.col("n_right").isNull(), "left").otherwise("right").alias("side"),
        F.coalesce("n_left", "n_right").alias("n_lines"),
    )


def typo_tolerant_join_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment keys that match no user, with every user key that one typing error away would match."""
    users = _users(spark, tables_dir).select("key").distinct()
    unmatched = count_by(_comments(spark, tables_dir), "key", name="n_comments").join(users, "key", "left_anti")
    unmatched = written(unmatched, "unmatched-keys")
    pairs = one_edit_apart(unmatched.select("key"), users).withColumnsRenamed({"left_key": "key", "right_key": "user_key"})
    return pairs.join(unmatched, "key").select(F.col("key").alias("comment_key"), "user_key", "n_comments")


def _qa_dump(spark: SparkSession, tables_dir: str, prefix: str) -> DataFrame:
    return keyed(tables.qa_lines(spark, tables_dir).where(F.col("file").startswith(prefix)))


def qa_files_join_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two question/answer dumps joined line by line on the first tab field (the whole line)."""
    joined = join_keyed(_qa_dump(spark, tables_dir, "qa_dump_a"), _qa_dump(spark, tables_dir, "qa_dump_b"), "inner")
    return joined.select("left_line", "right_line")


def run_qa_files_join(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    joined = join_keyed(_qa_dump(spark, tables_dir, "qa_dump_a"), _qa_dump(spark, tables_dir, "qa_dump_b"), "inner")
    write_joined(joined, out_path)


def run_csv_join(
    spark: SparkSession, left_paths: str | list[str], csv_paths: str | list[str], out_path: str, how: str = "inner", column: str = "asker_id"
) -> None:
    """Join keyed text files with quoted question/answer CSV files, from paths to saved ``left TAB right`` lines.

    A CSV line's key is one of its number columns, in plain digits. CSV lines
    that aren't whole records take no part; those without a number there match
    nothing, but outer and anti joins list them.
    """
    records = with_qa_parts(scan_lines(spark, csv_paths)).where("reason is null")
    joined = join_keyed(scan_keyed(spark, left_paths), records.select(F.col(column).cast("string").alias("key"), "line"), how)
    write_joined(joined, out_path)


def bloom_filtered_comments_query(spark: SparkSession, tables_dir: str, fpp: float = USER_FILTER_FPP) -> DataFrame:
    """Comment lines whose key a Bloom filter of the distinct user keys accepts.

    The filter is sized for the real number of distinct user keys (one
    distributed count), so its false-positive rate holds at any scale.
    """
    user_keys = _users(spark, tables_dir).select("key").distinct()
    bloom = build_bloom(user_keys, ["key"], user_keys.count(), fpp)
    return bloom_probe(_comments(spark, tables_dir), bloom, ["key"]).select("line_id", "line")


# --- check SQL (DuckDB) ----------------------------------------------------

_KEYED = """
WITH u AS (SELECT line_id, line, CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key FROM user_lines),
c AS (SELECT line_id, line, CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key FROM comment_lines)
"""

KEYED_LINES_SQL = _KEYED + """
SELECT 'left' AS side, line_id, key, line FROM u UNION ALL SELECT 'right' AS side, line_id, key, line FROM c
"""

KEYED_LINE_FAULTS_SQL = _KEYED + r"""
, a AS (SELECT 'left' AS side, line_id, line, key FROM u UNION ALL SELECT 'right', line_id, line, key FROM c)
SELECT side, line_id,
  CASE WHEN line = '' THEN 'empty_line' WHEN strpos(line, chr(9)) = 0 THEN 'no_tab' WHEN key = '' THEN 'empty_key'
       WHEN regexp_matches(key, '^[\x00-\x20]|[\x00-\x20]$') THEN 'padded_key' END AS reason
FROM a WHERE reason IS NOT NULL
"""

JOIN_FILES_INNER_SQL = _KEYED + "SELECT u.line AS left_line, c.line AS right_line FROM u JOIN c ON u.key = c.key"

JOIN_FILES_LEFT_OUTER_SQL = _KEYED + "SELECT u.line AS left_line, c.line AS right_line FROM u LEFT JOIN c ON u.key = c.key"

JOIN_FILES_RIGHT_OUTER_SQL = _KEYED + "SELECT u.line AS left_line, c.line AS right_line FROM u RIGHT JOIN c ON u.key = c.key"

JOIN_FILES_FULL_OUTER_SQL = _KEYED + "SELECT u.line AS left_line, c.line AS right_line FROM u FULL JOIN c ON u.key = c.key"

JOIN_FILES_SYMMETRIC_ANTI_SQL = _KEYED + """
SELECT u.line AS left_line, CAST(NULL AS VARCHAR) AS right_line FROM u WHERE u.key NOT IN (SELECT key FROM c)
UNION ALL
SELECT CAST(NULL AS VARCHAR) AS left_line, c.line AS right_line FROM c WHERE c.key NOT IN (SELECT key FROM u)
"""

JOIN_PAIRS_PER_KEY_SQL = _KEYED + """
, l AS (SELECT key, count(*) AS n_left FROM u GROUP BY key), r AS (SELECT key, count(*) AS n_right FROM c GROUP BY key)
SELECT l.key, n_left, n_right, n_left * n_right AS n_pairs FROM l JOIN r ON l.key = r.key
"""

COMMENTS_PER_USER_SQL = _KEYED + """
, l AS (SELECT key, count(*) AS n_user_lines FROM u GROUP BY key), r AS (SELECT key, count(*) AS n_comments FROM c GROUP BY key)
SELECT l.key, n_user_lines, coalesce(n_comments, 0) AS n_comments FROM l LEFT JOIN r ON l.key = r.key
"""

UNMATCHED_KEYS_REPORT_SQL = _KEYED + """
, l AS (SELECT key, count(*) AS n FROM u GROUP BY key), r AS (SELECT key, count(*) AS n FROM c GROUP BY key)
SELECT key, 'left' AS side, n AS n_lines FROM l WHERE key NOT IN (SELECT key FROM r)
UNION ALL
SELECT key, 'right' AS side, n AS n_lines FROM r WHERE key NOT IN (SELECT key FROM l)
"""

QA_FILES_JOIN_SQL = """
WITH k AS (SELECT file, line, CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key FROM qa_lines)
SELECT a.line AS left_line, b.line AS right_line FROM k a JOIN k b ON a.key = b.key
WHERE starts_with(a.file, 'qa_dump_a') AND starts_with(b.file, 'qa_dump_b')
"""
