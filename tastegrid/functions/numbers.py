"""Predicates and strict parsers for numeric values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts accept more than ASCII numbers (hex floats, "1d", other whitespace), so validate
# with a regex first. Possessive quantifiers keep matching linear-time on very long fields.
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PADDING = " \t\r"


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Check that a value is finite and positive, using comparisons that push down to Parquet."""
    return (value > 0) & (value < math.inf)


def strip_padding(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and carriage returns."""
    return F.btrim(text, F.lit(_PADDING))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed ASCII integer as a bigint; null if malformed or out of range."""
    return F.when(text.rlike(rf"\A{_INTEGER}\z"), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse an ASCII decimal number as a double; infinite on overflow, null if malformed."""
    return F.when(text.rlike(rf"\A{_DECIMAL}\z"), text.try_cast("double"))


def parse_decimal_list(text: Column) -> Column:
    """Parse comma-separated, optionally padded decimal numbers, treating empty fields as 0.

    A malformed field yields either a null element or a null array. The string is validated once,
    which is faster than a per-field lambda: given the allowed characters, a field casts
    successfully only if it is a decimal number with optional padding.
    """
    zero_filled = F.regexp_replace(
        F.concat(F.lit(","), text), f",[{_PADDING}]*+(?![^,])", ",0"
    )
    fields = F.split(F.substr(zero_filled, F.lit(2)), ",")
    return F.when(
        text.rlike(rf"\A[-+.,0-9eE{_PADDING}]*+\z"), fields.try_cast("array<double>")
    )


def floor_power_of_ten(count: Column) -> Column:
    """Round ``count`` down to a power of ten (1, 10, 100, ...); return 0 for zero or null."""
    num_digits = F.length(count.cast("string"))
    return F.when(
        count > 0, F.rpad(F.lit("1"), num_digits, "0").cast("bigint")
    ).otherwise(0)
