"""Exact integer arithmetic that avoids floating-point error."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit, pmod


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Return the quotient rounded down, including for negative dividends."""
    dividend = col(dividend) if isinstance(dividend, str) else dividend
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio of two count columns, rounded half up to two decimals, or null if the denominator is 0.

    Rounding a double would turn 29/200 into 0.14, because 0.145 has no exact binary representation.
    """
    return expr(
        f"((200 * {numerator} + {denominator}) DIV (2 * nullif({denominator}, 0))) / 100"
    )
