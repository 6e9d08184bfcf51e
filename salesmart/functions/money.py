"""Exact money arithmetic.

Doubles are summed in a task-dependent order, so their last digit can change
between runs, and half-way cases round differently in different engines.
Money is therefore carried as whole cents (``bigint``) inside aggregations and
only turned back into a double at the end.  Means and ratios are rounded half
up from the exact integer quotient: for ``s >= 0`` and ``n > 0`` the half-up
quotient of ``s / n`` is ``(2s + n) div (2n)``.

Unit prices can be below a cent, so a price is read as the decimal it prints as
(its shortest round-trip form: ``0.565`` stays ``0.565``) rather than as its
binary value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A unit price read as its printed decimal.  Ten integer digits and 17 fraction
# digits; an int quantity times this fits decimal(38,17) without losing scale.
PRICE_DECIMAL = "decimal(27,17)"

# The same for prices of 10^10 and more, which as doubles have no more than
# seven fraction digits.
LARGE_PRICE_DECIMAL = "decimal(27,7)"

# Price type for sums of unit prices: twelve digits on each side of the point
# leave room in decimal(34,12) for sums over ten billion rows.
PRICE_SUM_DECIMAL = "decimal(24,12)"

# Totals multiplied for a ratio outgrow a bigint long before the totals do.
WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a, b) -> Column:
    """Exact integral division (``a div b``), NULL when ``b`` is 0."""
    return F.call_function("div", _col(a), _col(b))


def line_total(quantity="Quantity", unit_price="UnitPrice") -> Column:
    """Quantity times unit price in exact decimal arithmetic, rounded half up
    to cents, as a double.

    Usual prices have at most four fraction digits, so their lines are
    multiplied as whole numbers, which is as exact and much faster."""
    units, price = _col(quantity).cast("decimal(10,0)"), _col(unit_price)
    parts = F.rint(price * F.lit(10000.0))
    usual = _col(quantity).between(0, 10**6) & price.between(0.0, 1e5) & (parts / F.lit(10000.0) == price)
    cents = int_div(_col(quantity).cast("long") * parts.cast("long") + 50, F.lit(100))
    exact = [F.round(units * price.try_cast(d), 2).cast("double") for d in (PRICE_DECIMAL, LARGE_PRICE_DECIMAL)]
    # beyond 10^20 a double has no cents left to round
    unusual = F.coalesce(*exact, F.when(~F.isnan(price), _col(quantity) * price))
    return F.when(usual, from_cents(cents)).otherwise(unusual)


def to_cents(amount) -> Column:
    """A double holding whole cents, as a bigint number of cents."""
    return F.rint(_col(amount) * F.lit(100)).cast("long")


def from_cents(cents) -> Column:
    """Whole cents back to a double amount."""
    return _col(cents) / F.lit(100.0)


def half_up_div(numerator, denominator) -> Column:
    """``numerator / denominator`` rounded half up (away from zero) to an
    integer.  Inputs are integral; NULL when the denominator is 0 or NULL."""
    num = _col(numerator).cast(WIDE)
    den = _col(denominator).cast(WIDE)
    return F.when(
        den > 0,
        F.signum(num).cast("long") * int_div(F.abs(num) * 2 + den, den * 2),
    )


def mean_cents(sum_cents, count) -> Column:
    """Mean of cent amounts rounded half up to cents, as a double amount."""
    return from_cents(half_up_div(sum_cents, count))


def mean_scaled(total, count, places: int) -> Column:
    """Mean of integer values rounded half up to ``places`` decimals."""
    scale = 10**places
    return half_up_div(_col(total).cast(WIDE) * scale, count) / F.lit(float(scale))


def share_pct(part_cents, whole_cents, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half up to ``places`` decimals; NULL when
    the whole is 0."""
    scale = 10**places
    return half_up_div(_col(part_cents).cast(WIDE) * (100 * scale), whole_cents) / F.lit(float(scale))


def price_units(unit_price="UnitPrice") -> Column:
    """A unit price as a decimal with twelve fraction digits, for exact sums."""
    return _col(unit_price).try_cast(PRICE_SUM_DECIMAL)


def mean_price_cents(sum_price_units, count) -> Column:
    """Mean of prices summed with :func:`price_units`, rounded half up to
    cents, as a double.  Prices are positive, so the sum is non-negative."""
    # Narrow decimal literals keep the scale exact: decimal(32,12) * decimal(3,0)
    # fits decimal(36,12), while a plain int literal would cost five digits.
    num = _col(sum_price_units) * F.lit(200).cast("decimal(3,0)") + _col(count).cast("decimal(20,0)")
    return F.when(_col(count) > 0, int_div(num, _col(count) * 2)) / F.lit(100.0)
