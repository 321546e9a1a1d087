"""Strict parsers for text fields.

Each converts an array of strings to an array of typed values, with null for strings that don't match the expected
format exactly. Spark's built-in casts trim whitespace and accept forms such as `1d`, `Infinity` or a date without
a time, which would let malformed records into typed tables.
"""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    right,
    split,
    substr,
    timestamp_micros,
    transform,
    translate,
    unix_micros,
    when,
)

from dealsieve.functions.numeric import INT_RANGE, ColumnOrName

DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
INTEGER_PATTERN = r"\A-?\d++\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
CSV_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'
QUOTED_FIELD_PATTERN = r'\A(?:"[^"]*+")++\z'


def parse_decimals(texts: Column) -> Column:
    """Parse finite doubles with an optional sign and exponent."""
    numbers = transform(
        texts, lambda text: when(text.rlike(DECIMAL_PATTERN), text.cast("double"))
    )
    return transform(numbers, lambda number: when(F.abs(number) < math.inf, number))


def parse_integers(texts: Column) -> Column:
    """Parse 32-bit integers; `8.0` and `8e0` both parse as 8."""
    return transform(
        parse_decimals(texts),
        lambda number: when(
            (number % 1 == 0) & number.between(*INT_RANGE), number.cast("int")
        ),
    )


def parse_ids(texts: Column) -> Column:
    """Parse 64-bit integers in plain integer notation only, to avoid losing precision in a cast through double."""
    return transform(
        texts, lambda text: when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    )


def parse_booleans(texts: Column) -> Column:
    """Parse the exact strings `True` and `False` as booleans."""
    return transform(
        texts, lambda text: when(text.isin("True", "False"), text == "True")
    )


def parse_instants(texts: Column) -> Column:
    """Parse valid ISO 8601 timestamps with seconds and `Z` or an offset, which may exceed Spark's 18-hour limit."""

    def parse_timestamp(text: Column) -> Column:
        local_as_utc = concat(left(text, length(text) - 6), lit("Z")).try_cast(
            "timestamp"
        )
        offset = (
            right(text, lit(6))
            .cast("interval hour to minute")
            .cast("interval second")
            .cast("bigint")
        )
        shifted = timestamp_micros(unix_micros(local_as_utc) - offset * 1_000_000)
        return when(
            text.rlike(TIMESTAMP_PATTERN),
            when(text.endswith("Z"), text.try_cast("timestamp")).otherwise(shifted),
        )

    return transform(texts, parse_timestamp)


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV record into unquoted fields. Return null if its quotes are unbalanced."""
    quotes_balanced = regexp_count(line, lit('"')) % 2 == 0
    fields = regexp_extract_all(concat(line, lit(",")), lit(CSV_FIELD_PATTERN), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        quotes_balanced, transform(fields, _unquote)
    )


def slugify(text: ColumnOrName) -> Column:
    """Build a locale-independent registry name by lowercasing A-Z and replacing spaces with dashes."""
    return translate(text, string.ascii_uppercase + " ", string.ascii_lowercase + "-")


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.rlike(QUOTED_FIELD_PATTERN), unquoted
    ).otherwise(field)
