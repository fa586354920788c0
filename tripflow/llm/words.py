"""Column expressions over the words of a text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Runs of ASCII white space; everything else belongs to a word.
SPACES = r"[\x20\x09-\x0D]+"
# Runs of ASCII characters other than letters and digits; other scripts belong to words.
ASCII_MARKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split_words(text: Column, separators: str) -> Column:
    """The non-empty pieces of ``text`` between runs of separators; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, though the body may use it in many places."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def hash_each(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def window_hashes(hashes: Column, span: int) -> Column:
    """One hash for each run of ``span`` consecutive elements, by start; empty when there are fewer."""
    starts = F.sequence(F.lit(0), F.size(hashes) - span)
    each = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(span)]))
    return F.when(F.size(hashes) >= span, each).otherwise(F.array().cast("array<bigint>"))


def window_minima(values: Column, width: int) -> Column:
    """The least element of each run of ``width`` consecutive elements, by start."""
    if width == 1:
        return values
    starts = F.sequence(F.lit(0), F.size(values) - width)
    each = F.transform(starts, lambda i: F.least(*[F.get(values, i + j) for j in range(width)]))
    return F.when(F.size(values) >= width, each).otherwise(F.array().cast("array<bigint>"))


def covered_words(runs: Column) -> Column:
    """Words covered by runs given as sorted structs (start, length), overlaps counted once."""
    zero = F.struct(F.lit(0).cast("bigint").alias("covered"), F.lit(0).alias("end"))

    def add(seen: Column, run: Column) -> Column:
        stop = run["start"] + run["length"]
        new = F.greatest(F.lit(0), stop - F.greatest(seen["end"], run["start"]))
        return F.struct((seen["covered"] + new).alias("covered"), F.greatest(seen["end"], stop).alias("end"))

    return F.aggregate(runs, zero, add, lambda seen: seen["covered"])


def all_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)
