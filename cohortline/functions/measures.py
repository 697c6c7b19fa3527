"""Ratio and rate expressions with exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortline.functions.columns import ColumnOrName, as_column
from cohortline.schemas import MONEY

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return the count ``part`` as a percentage of ``whole``, rounded half up to two decimal places.

    Integer arithmetic avoids floating-point error: as a double, 23 of 160 is slightly below 14.375.
    The result is null if ``whole`` is zero.
    """
    part = as_column(part).cast("long")
    whole = F.nullifzero(as_column(whole).cast("long"))
    return F.call_function("div", part * 20_000 + whole, whole * 2) / 100


def mean_amount(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``total / count`` rounded to the cent, half away from zero, or null if ``count`` is zero.

    ``avg`` first rounds a decimal mean to six places, and that double rounding can give the wrong cent.
    """
    return F.try_divide(total, count).cast(MONEY)


def one_decimal(percentage: ColumnOrName) -> Column:
    """Round a two-decimal percentage to one decimal place for display, using half-even rounding."""
    return F.bround(as_column(percentage).cast("decimal(9,2)"), 1).cast("double")


def wilson_interval(
    successes: ColumnOrName, trials: ColumnOrName, name: str
) -> dict[str, Column]:
    """Return the success rate and its 95% Wilson score interval, which is suitable for small samples.

    The columns are keyed ``name``, ``{name}_low`` and ``{name}_high``.
    """
    successes = as_column(successes)
    trials = as_column(trials)
    rate = successes / trials
    adjusted_trials = trials + Z_95**2
    centre = (successes + Z_95**2 / 2) / adjusted_trials
    margin = Z_95 * F.sqrt(successes * (1 - rate) + Z_95**2 / 4) / adjusted_trials
    low = F.greatest(centre - margin, F.lit(0.0))
    high = F.least(centre + margin, F.lit(1.0))
    return {name: rate, f"{name}_low": low, f"{name}_high": high}
