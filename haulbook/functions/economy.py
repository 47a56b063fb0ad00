"""Unit conversions and validation rules for fuel economy and odometer readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.domain import (
    GALLONS_PER_LITER,
    MAX_MPG,
    MILES_PER_KM,
    MIN_MPG,
    ODOMETER_TOLERANCE_KM,
)

# Adding or subtracting this fraction of a double yields the adjacent representable value (one ULP away).
_RELATIVE_ULP_STEP = 1.25 * 2.0**-53


def to_miles(km: Column) -> Column:
    return km * MILES_PER_KM


def to_gallons(liters: Column) -> Column:
    return liters * GALLONS_PER_LITER


def compute_mpg(km: Column, liters: Column) -> Column:
    """Compute miles per gallon; null unless ``liters`` is positive."""
    return F.when(liters > 0, F.try_divide(to_miles(km), to_gallons(liters)))


def is_unreasonable(mpg: Column) -> Column:
    """Return whether ``mpg`` is outside the valid range. False for null."""
    return F.coalesce(~mpg.between(MIN_MPG, MAX_MPG), F.lit(False))


def reasonable_miles(gallons: Column) -> Column:
    """Return the ``[min, max]`` miles that give a valid MPG for ``gallons``; null if ``gallons`` is zero or null.

    The bounds match :func:`is_unreasonable` exactly. To allow for floating-point rounding, each bound is the
    outermost valid value among the product of ``gallons`` and the MPG limit and its two adjacent doubles.
    """

    def compute_bound(mpg: float, outward_step: float) -> Column:
        product = gallons * mpg
        candidates = (
            product + product * outward_step,
            product,
            product - product * outward_step,
        )
        return F.coalesce(
            *(
                F.when((miles / gallons).between(MIN_MPG, MAX_MPG), miles)
                for miles in candidates
            )
        )

    return F.when(
        gallons != 0,
        F.sort_array(
            F.array(
                compute_bound(MIN_MPG, -_RELATIVE_ULP_STEP),
                compute_bound(MAX_MPG, _RELATIVE_ULP_STEP),
            )
        ),
    )


def exceeds_odometer_tolerance(left_km: Column, right_km: Column) -> Column:
    """Return whether two distances differ by more than the odometer tolerance. False if either is null."""
    return F.coalesce(F.abs(left_km - right_km) > ODOMETER_TOLERANCE_KM, F.lit(False))


def sum_or_zero(column: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0.0))
