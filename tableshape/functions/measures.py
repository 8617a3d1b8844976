"""Numeric conversions for sensor readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableshape.functions._util import as_column

# Physically plausible air temperature in degrees Fahrenheit, inclusive bounds.
PLAUSIBLE_F_MIN = -60.0
PLAUSIBLE_F_MAX = 140.0


def f_to_c(c) -> Column:
    """Fahrenheit to Celsius, unrounded: ``(F - 32) / 1.8``. Text that is not a number gives NULL."""
    col = as_column(c)
    # A cast would read the type suffixes of "50f" and "50d". The type test folds away in the plan.
    suffixed = (F.typeof(col) == "string") & col.cast("string").rlike(r"[dDfF]\s*\z")
    return F.when(~suffixed, (col.try_cast("double") - F.lit(32.0)) / F.lit(1.8))


def is_plausible_f(c) -> Column:
    """True for a non-NULL temperature within -60..140 F; False otherwise (never NULL)."""
    col = as_column(c)
    return F.coalesce(col.between(PLAUSIBLE_F_MIN, PLAUSIBLE_F_MAX), F.lit(False))
