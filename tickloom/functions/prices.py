"""Exact fixed-point price arithmetic.

Exchange prices are multiples of 0.0001 (one price unit), up to a billion in magnitude. Integer units make
sums independent of row order and avoid rounding errors in threshold checks such as "more than five percent".
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_SCALE = 10_000


def to_price_units(price: Column | str) -> Column:
    """Convert a price to integer price units (ten-thousandths)."""
    price = F.col(price) if isinstance(price, str) else price
    return F.rint(price * PRICE_SCALE).try_cast("bigint")


def to_decimal_units(amount: Column) -> Column:
    """Cast an amount in price units to decimal so that sums do not overflow."""
    return amount.try_cast("decimal(18, 0)")


def turnover_units() -> Column:
    """Return a trade's turnover (price times size) in price units."""
    return to_decimal_units(to_price_units("trade_pr")) * F.col("trade_size")


def twice_mid_units() -> Column:
    """Return twice the midpoint (bid plus ask) in price units. Doubling keeps the value an integer."""
    return to_price_units("bid_pr") + to_price_units("ask_pr")


def spread_bps() -> Column:
    """Return the quoted spread in basis points of the midpoint."""
    return (
        20_000
        * (to_price_units("ask_pr") - to_price_units("bid_pr"))
        / twice_mid_units()
    )


def mean_price(total_units: Column, weight: Column) -> Column:
    """Return ``total_units / weight`` as a price, or null if the weight is not positive.

    The integer quotient and remainder are computed exactly, so equal means produce identical
    doubles regardless of how large the totals are.
    """

    def compute_mean(total: Column) -> Column:
        return (
            F.call_function("div", total, weight)
            + (total % weight).cast("double") / weight
        ) / PRICE_SCALE

    # Bigint division is much faster, so fall back to decimal only when the total overflows a bigint.
    return F.when(
        weight > 0,
        F.coalesce(
            compute_mean(total_units.try_cast("bigint")), compute_mean(total_units)
        ),
    )


def percent_to_fraction(percent: float) -> Fraction:
    """Convert a percentage to an exact fraction via its decimal representation, e.g. 0.5 becomes 1/200."""
    return Fraction(str(percent)) / 100


def exceeds_percent(change: Column, base: Column, percent: float) -> Column:
    """Check with exact arithmetic whether ``change`` exceeds ``percent`` of ``base``. Both columns must be integers."""
    threshold = percent_to_fraction(percent)
    return change * threshold.denominator > base * threshold.numerator


def ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return an exact sort key for the ratio of two positive amounts in price units.

    The key is an array of long-division digits in base 10^13. Amounts are at most 10^13, so two
    fractional digits are enough to distinguish any two unequal ratios.
    """
    digits, dividend = [], to_decimal_units(numerator)
    for _ in range(3):
        digits.append(F.call_function("div", dividend, denominator))
        dividend = to_decimal_units(dividend % denominator) * 10**13
    return F.array(*digits)
