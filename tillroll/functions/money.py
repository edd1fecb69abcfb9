"""Order-independent sums of monetary amounts stored as doubles.

Amounts are summed in steps of 1/10,000 of the currency unit. Integers add exactly as doubles, so
totals up to 900 billion do not depend on how rows are partitioned or batched, and equal totals
compare equal. Larger totals and finer amounts keep ordinary double precision, where a decimal sum
would overflow or truncate. A tick is 2 ** 14 steps: dividing by a power of two is lossless, and
keeps a sum in ticks finite whenever the unscaled sum is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STEPS_PER_UNIT, _STEPS_PER_TICK = 10_000, 2**14
TICKS_PER_UNIT = _STEPS_PER_UNIT / _STEPS_PER_TICK
TICKS_PER_CENT = 100 / _STEPS_PER_TICK
# Above this many ticks a double cannot represent cents, so rounding is skipped.
_MAX_EXACT_TICKS = 2.0**53

# Exact scale factor that lets even the largest amount be squared and summed without overflow.
SQUARE_SAFE_SCALE = 2.0**-560


def to_ticks(column: str) -> Column:
    """Convert an amount to ticks. Exact for amounts with at most four decimal places."""
    steps_sql = f"rint(`{column}` * {_STEPS_PER_UNIT}D)"
    exact_sql = f"{steps_sql} / {_STEPS_PER_TICK}"
    fallback_sql = f"`{column}` * {TICKS_PER_UNIT}D"
    return F.expr(
        f"IF({steps_sql} / {_STEPS_PER_UNIT} = `{column}`, {exact_sql}, {fallback_sql})"
    )


def ticks_to_rounded_amount(ticks_sql: str) -> Column:
    """Convert a SQL expression in ticks to an amount rounded to cents, half to even."""
    rounded_sql = f"rint(({ticks_sql}) / {TICKS_PER_CENT}D) / 100 + 0D"
    return F.expr(
        f"IF(abs({ticks_sql}) < {_MAX_EXACT_TICKS}D, {rounded_sql}, ({ticks_sql}) / {TICKS_PER_UNIT}D)"
    )


def format_currency(column: str) -> Column:
    """Format an amount for display, such as `$1,250.00`."""
    return F.expr(f"concat('$', format_number(`{column}`, 2))")
