"""Exact money sums and exact rounding of ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as a decimal so that totals do not depend on the order of addition.
MONEY = "decimal(38,9)"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def money(col) -> Column:
    """A double amount as an exact decimal, for order-independent sums."""
    return _col(col).cast(MONEY)


def exact_round_ratio(numerator, denominator, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` decimals, as a double.

    Both operands must be integral (long or decimal with scale 0) and the denominator
    positive. The quotient is taken in integer arithmetic (the remainder is subtracted
    before dividing), so no intermediate rounding can move a result across a half.
    """
    scale = 10 ** places
    num = _col(numerator).cast("decimal(38,0)")
    den = _col(denominator).cast("decimal(38,0)")
    twice_den = (den * F.lit(2)).cast("decimal(38,0)")
    magnitude = (F.abs(num) * F.lit(2 * scale) + den).cast("decimal(38,0)")
    whole = ((magnitude - F.pmod(magnitude, twice_den)) / twice_den).cast("decimal(38,0)")
    signed = F.when(num < 0, -whole).otherwise(whole)
    return F.when(den > 0, signed.cast("double") / F.lit(float(scale)))


def percent(part, total, places: int = 2) -> Column:
    """100 * part / total rounded half away from zero; null when total is 0. Integral inputs."""
    return exact_round_ratio(_col(part).cast("decimal(38,0)") * F.lit(100), total, places)
