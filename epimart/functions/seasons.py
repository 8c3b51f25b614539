"""Monthly estimates of yearly counts. Values are modeled, as the source reports have no monthly data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative deviation from the monthly mean at the March peak and the September trough.
SEASONAL_AMPLITUDE = 0.1


def explode_months(first: int = 1) -> Column:
    """Explode each row into one row per month, from `first` through December."""
    return F.explode(F.sequence(F.lit(first), F.lit(12)))


def monthly_estimate(
    yearly: Column | str, month: Column, amplitude: float = SEASONAL_AMPLITUDE
) -> Column:
    """Estimate a monthly count as yearly / 12 times a sinusoidal seasonal factor, rounded half to even.

    The twelve estimates may not sum to the yearly count. Reordering the floating-point operations
    would change how ties round.
    """
    # Use an array of constants so that Spark evaluates the sines once instead of per row.
    factors_sql = ", ".join(
        f"1 + {float(amplitude)!r}D * sin({month_no} * pi() / 6)"
        for month_no in range(1, 13)
    )
    seasonal_factor = F.element_at(F.expr(f"array({factors_sql})"), month)
    return F.rint(F.try_divide(yearly, F.lit(12)) * seasonal_factor).cast("bigint")
