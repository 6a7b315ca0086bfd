"""Exact ratios rounded once, halves away from zero.

Every percentage and mean in the reports is a ratio of two integers (row
counts, sums of integer days, or sums of fixed-point amounts scaled to
integers). Dividing in floating point and then rounding drifts on exact
halves (201/200 to 2 places is 1.005 exactly, which doubles store as
1.00499...), and Spark's decimal division keeps only six digits, which
rounds twice. Instead the quotient is formed with integer division:

    round(a / b, k) = sign(a*b) * floor((2*|a|*10^k + |b|) / (2*|b|)) / 10^k

The arithmetic runs in ``decimal(38,0)``; the final value is a double, the
nearest one to the exact decimal result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _as_col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def rounded_units(num, den, places: int) -> Column:
    """``num / den`` rounded to ``places`` decimals, as an integer count of 10^-places units."""
    scale = 10**places
    n = _as_col(num).cast(_INT)
    d = F.when(_as_col(den) != 0, _as_col(den)).cast(_INT)
    a, b = F.abs(n), F.abs(d)
    quotient = F.call_function("div", a * F.lit(2 * scale).cast(_INT) + b, b * F.lit(2).cast(_INT))
    negative = (n < 0) != (d < 0)
    return F.when(negative, -quotient).otherwise(quotient)


def round_ratio(num, den, places: int) -> Column:
    """``num / den`` rounded to ``places`` decimals, halves away from zero.

    ``num`` and ``den`` must hold integer values. The result is NULL when
    either is NULL or ``den`` is 0.
    """
    return rounded_units(num, den, places).cast("double") / F.lit(float(10**places))


def pct(part, whole, places: int = 1) -> Column:
    """100 x part / whole, rounded exactly."""
    return round_ratio(_as_col(part).cast(_INT) * F.lit(100).cast(_INT), whole, places)


def mean(total, count, places: int = 2) -> Column:
    """total / count rounded exactly; NULL when nothing was counted."""
    return round_ratio(total, count, places)


def scaled(amount, digits: int) -> Column:
    """A fixed-point amount with ``digits`` decimals as an exact integer."""
    return (_as_col(amount) * F.lit(10**digits)).cast(_INT)


def risk_score(late, rows, delay_sum, delay_count, places: int = 1) -> Column:
    """0.7 x late % + 0.3 x 10 x mean delay, from unrounded values.

    Equal to (70 x late x delay_count + 3 x delay_sum x rows) /
    (rows x delay_count), so it is one exact ratio. NULL when no delay is
    known (delay_count = 0) or there are no rows.
    """
    late_d, rows_d = _as_col(late).cast(_INT), _as_col(rows).cast(_INT)
    dsum, dcnt = _as_col(delay_sum).cast(_INT), _as_col(delay_count).cast(_INT)
    num = late_d * F.lit(70).cast(_INT) * dcnt + dsum * F.lit(3).cast(_INT) * rows_d
    return round_ratio(num, rows_d * dcnt, places)


def difference_of_ratios(a, b, c, d, places: int = 1) -> Column:
    """a/b - c/d rounded exactly (for spreads and lifts)."""
    a, b, c, d = (_as_col(x).cast(_INT) for x in (a, b, c, d))
    return round_ratio(a * d - c * b, b * d, places)
