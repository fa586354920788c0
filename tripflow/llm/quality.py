"""Quality rules whose cutoffs follow the language and source of a document.

Fixed rules first reject texts that are too short or repeat themselves. For
the texts that pass, mergeable KLL quantile sketches of three rates are built
per language and source: symbols per word, repeated lines per line and
characters per word. A document is rejected when a rate lies far outside the
middle half of its own group, so that a source full of tables or a language of
long words sets its own cutoffs. Groups with few documents use the merged
sketch of their language.

Nulls: a NULL text has no words and fails the fixed rules. NULL languages and
sources form groups of their own. Repeated rows are judged alike. Extra columns
are kept; added columns replace columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables
from tripflow.llm.words import SPACES, all_of, bind, covered_words, hash_each, split_words, window_hashes
from tripflow.runtime import with_columns_once

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = r"[^#*$%&|<>]+"
# Rate -> least spread of the middle half; narrower groups are taken to be this wide.
RATES = {"symbol_rate": 0.1, "repeated_line_rate": 0.15, "word_length": 1.0}
# Distance from the middle half, in spreads, at which a document is an outlier.
REACH = 3.0
# Groups with fewer documents borrow the sketch of their language.
MIN_GROUP = 200
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def repeated_words(hashes: Column) -> Column:
    """Words inside windows of five words that occur twice or more in the text."""

    def count(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda e, i: F.coalesce(F.get(ordered, i - 1)["h"] == e["h"], F.lit(False))
                | F.coalesce(F.get(ordered, i + 1)["h"] == e["h"], F.lit(False)),
            )

        starts = F.sort_array(F.transform(bind(pairs, repeats), lambda e: e["i"]))
        runs = F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(REPEAT_WINDOW).alias("length")))
        return covered_words(runs)

    # Most texts repeat no window, which the cheaper distinct count shows.
    return bind(
        window_hashes(hashes, REPEAT_WINDOW),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("bigint")).otherwise(count(w)),
    )


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the word, symbol, line and repetition counts, ``base_failed`` and the three rates."""
    text = F.coalesce(F.col("text"), F.lit(""))
    added = [*MEASURES, *RATES, "base_failed"]
    docs = docs.drop(*added)
    docs = with_columns_once(
        docs,
        _words=split_words(F.col("text"), SPACES),
        _lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    )
    docs = with_columns_once(docs, _hashes=hash_each(F.col("_words")))
    docs = with_columns_once(
        docs,
        n_words=F.size("_words").cast("bigint"),
        word_chars=F.char_length(F.array_join("_words", "")).cast("bigint"),
        n_symbols=F.char_length(F.regexp_replace(text, SYMBOLS, "")).cast("bigint"),
        n_lines=F.size("_lines").cast("bigint"),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        n_repeat_words=repeated_words(F.col("_hashes")),
    ).drop("_words", "_lines", "_hashes")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return docs.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
        "symbol_rate": F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
        "repeated_line_rate": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    })


def rate_limits(measured: DataFrame, min_group: int = MIN_GROUP, reach: float = REACH) -> DataFrame:
    """Lowest and highest accepted rates per language and source, from merged quantile sketches."""
    passed = measured.where(~F.col("base_failed"))
    by_source = tables.saved(
        passed.groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATES]
        ),
        "rate-sketches",
    )
    by_lang = by_source.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.kll_merge_agg_double(r).alias(f"_{r}") for r in RATES]
    )
    both = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")))
    limits = []
    for rate, least in RATES.items():
        sketch = F.when(F.col("n") >= min_group, F.col(rate)).otherwise(F.col(f"_{rate}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        spread = reach * F.greatest(high - low, F.lit(least))
        limits += [(low - spread).alias(f"{rate}_min"), (high + spread).alias(f"{rate}_max")]
    return both.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *limits)


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``kept``: the fixed rules pass and every rate lies within its group's limits."""
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    within = all_of([F.col(r).between(F.col(f"{r}_min"), F.col(f"{r}_max")) for r in RATES])
    judged = measured.drop("kept").join(limits, same_group, "left")
    judged = judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))
    return judged.select(*[c for c in measured.columns if c != "kept"], "kept")


def quality_rules_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and the quality verdict of every document."""
    docs = tables.documents(spark, tables_dir, "doc_id", "text", "lang", "source")
    measured = tables.saved(with_measures(docs).drop("text"), "measures")
    judged = judge(measured, rate_limits(measured))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *RATES
    )


def reject_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    limits = tables.saved(rate_limits(with_measures(docs.select("text", "lang", "source")).drop("text")), "rate-limits")
    judged = judge(with_measures(tables.set_aside(docs, "text", "lang", "source")), limits)
    return tables.put_back(judged.where("kept"), docs)
