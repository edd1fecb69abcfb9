"""Strict parsing of numbers and dates from strings.

Spark's casts are too lenient for manually entered data: they accept `NaN`, `2d` and `2024-06`.
These functions validate the format first and return null for invalid input, even in ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear on long strings; `\z` rejects a trailing newline.
NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_double(name: str) -> Column:
    """Parse a finite decimal number as a double, allowing surrounding spaces, sign and exponent."""
    cast_sql = f"try_cast(`{name}` AS DOUBLE)"
    is_valid_sql = (
        f"`{name}` RLIKE r'{NUMBER_PATTERN}' AND abs({cast_sql}) < double('inf')"
    )
    # Adding zero normalises -0.0 to 0.0, so that equal values also hash and print identically.
    return F.expr(f"CASE WHEN {is_valid_sql} THEN {cast_sql} + 0D END")


def readable_date(name: str) -> Column:
    """Parse a valid calendar date in exact yyyy-MM-dd format, or return null."""
    return F.expr(
        f"CASE WHEN `{name}` RLIKE r'{DATE_PATTERN}' THEN try_cast(`{name}` AS DATE) END"
    )


def strict_date(name: str) -> Column:
    """Parse a date like `readable_date`, but fail the job on invalid input. Nulls pass through."""
    parse_error = F.expr(
        f"IF(`{name}` IS NULL, NULL, raise_error(concat('unreadable date: ', `{name}`)))"
    )
    return F.coalesce(readable_date(name), parse_error)


def parse_decimal(
    text_column: str, double_column: str, precision: int, scale: int
) -> Column:
    """Parse `text_column` as a decimal, rounding half away from zero. Return null on overflow.

    `double_column` holds `parse_double(text_column)`. Rounding uses the original string because
    `1.005` is slightly less than that as a double. Values that round to zero skip the cast, which
    would otherwise expand an exponent such as `1e-999999999` digit by digit.
    """
    decimal_type = f"DECIMAL({precision}, {scale})"
    return F.expr(
        f"""CASE WHEN abs(`{double_column}`) < 1e-{scale + 1} THEN CAST(0 AS {decimal_type})
                 WHEN `{double_column}` IS NOT NULL THEN try_cast(`{text_column}` AS {decimal_type}) END"""
    )
