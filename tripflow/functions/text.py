"""String expressions that reproduce how the trip and join jobs read raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what a Java-style trim strips from both ends.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An integer after trimming: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Strip characters up to U+0020 (spaces, tabs, \\r, control characters) from both ends."""
    return F.btrim(col_of(c), F.lit(TRIM_CHARS))


def comma_fields(line: Column | str) -> Column:
    """Split at every comma, ignoring quotes, dropping trailing empty fields.

    An empty line gives one empty field; a line of only commas gives none.  A
    final ``\\r`` stays in its field.
    """
    line = col_of(line)
    # Few lines end in a comma, so only those are searched from their end.
    ends_empty = F.endswith(line, F.lit(","))
    stripped = F.rtrim(line, F.lit(","))
    return (
        F.when(ends_empty & (stripped == ""), F.array().cast("array<string>"))
        .otherwise(F.split(F.when(ends_empty, stripped).otherwise(line), ",", -1))
    )


def is_decimal(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN)


def to_float_or_null(c: Column) -> Column:
    """Read text as FLOAT when it is a plain decimal number, else NULL."""
    return F.when(is_decimal(c), c.try_cast("float"))


def to_int_or_null(c: Column, type_name: str = "int") -> Column:
    """Read text as an integer type when it is sign and digits only, else NULL."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(type_name))


def first_tab_field(line: Column | str) -> Column:
    """The join key of a keyed text line: the text before the first tab, or the whole line."""
    return F.substring_index(col_of(line), "\t", 1)
