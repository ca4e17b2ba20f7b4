"""Exact rounding rules for readings and their means.

Readings are written with a few decimals, and their means often land exactly on
a rounding tie (22.85 to one decimal).  Floating-point ``avg`` followed by
``round`` decides such ties by representation error, so results would change
with the partitioning.  Here sums are exact decimals and the final division is
done in integers with a half-to-even rule, so every mean is reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept from each input value before summing.  Sensor values carry
# at most three, so six keeps every input exactly.
INPUT_SCALE = 6

_INT_TYPE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int) -> Column:
    """Round one value to ``digits`` decimals, ties to even, nulls kept.

    ``bround`` works on the decimal form of the double, so 0.125 gives 0.12 and
    60.5 gives 60.0.
    """
    return F.bround(_col(c), digits) + F.lit(0.0)


def truncate_int(c) -> Column:
    """Drop the fraction toward zero (60.9 gives 60, -2.7 gives -2); null for what no int can hold."""
    return _col(c).try_cast("int")


def div_half_even(num, den) -> Column:
    """``num / den`` rounded half to even to an integer, computed exactly.

    Both arguments are integral; ``den`` must be positive.  ``div`` is exact
    integral division on decimals, and the tie test compares twice the exact
    remainder with the divisor, so no floating-point error enters.
    """
    n = _col(num).cast(_INT_TYPE)
    d = _col(den).cast(_INT_TYPE)
    a = F.abs(n)
    q = F.call_function("div", a, d)
    twice_r = (a - q * d) * 2
    up = (twice_r > d) | ((twice_r == d) & (F.pmod(q, F.lit(2)) == 1))
    res = q + up.cast("long")
    return F.when(n < 0, -res).otherwise(res)


# Scaled values are summed as longs: the low SPLIT_BITS bits and the rest.  Each
# partial sum then stays far from overflow (the low part only after about 8.8e12
# values in one group), while long sums run at the speed of ``avg``; a decimal
# sum would be exact too but several times slower.
SPLIT_BITS = 20

# A value of STEP or more is too large to be scaled into a long.  Its whole
# multiples of STEP are summed apart, and only the rest is scaled.
STEP = float(2**43)

# Values from here on, infinite ones among them, have no exact sum.
LIMIT = 1e25


def scaled(c) -> Column:
    """A value below ``STEP`` times 10**INPUT_SCALE as an exact long."""
    return F.rint(_col(c) * F.lit(float(10**INPUT_SCALE))).cast("long")


def exact_sum(c) -> Column:
    """Aggregate: exact sum of the scaled values, as decimal(38,0); an error for values of ``LIMIT`` or more."""
    x = _col(c)
    steps = F.when(F.abs(x) >= STEP, (x / F.lit(STEP)).cast("long"))
    u = scaled(F.when(F.abs(x) >= STEP, x - steps * F.lit(STEP)).otherwise(x))
    hi = F.sum(F.shiftright(u, SPLIT_BITS)).cast(_INT_TYPE)
    lo = F.sum(u.bitwiseAND(F.lit((1 << SPLIT_BITS) - 1))).cast(_INT_TYPE)
    large = F.coalesce(F.sum(steps), F.lit(0)).cast("decimal(18,0)") * F.lit(int(STEP) * 10**INPUT_SCALE).cast("decimal(20,0)")
    return (hi * F.lit(1 << SPLIT_BITS) + lo + large).cast(_INT_TYPE)


def exact_mean(c, digits: int) -> Column:
    """Aggregate: exact decimal mean of the non-null values, half to even.

    Returns null for a group with no non-null value.  Values of ``LIMIT`` or
    more are added as doubles, so an infinite value makes the mean infinite.
    """
    x = _col(c)
    n = F.count(x)
    den = n * F.lit(10 ** (INPUT_SCALE - digits))
    beyond = F.sum(F.when(F.abs(x) >= LIMIT, x))
    total = exact_sum(F.when(F.abs(x) >= LIMIT, F.lit(0.0)).otherwise(x))
    mean = div_half_even(total, den).cast("double") / F.lit(float(10**digits))
    return F.when(n > 0, F.when(beyond.isNull(), mean).otherwise(beyond / n + mean))


def percent(hits, rows, digits: int = 1, empty=None) -> Column:
    """``100 * hits / rows`` rounded half to even; ``empty`` when rows is 0."""
    scale = 100 * 10**digits
    q = div_half_even(_col(hits) * F.lit(scale), _col(rows))
    value = q.cast("double") / F.lit(float(10**digits))
    fallback = F.lit(empty).cast("double") if empty is not None else F.lit(None).cast("double")
    return F.when(_col(rows) > 0, value).otherwise(fallback)
