"""Statistical aggregates that return null when undefined, instead of raising or returning numerical noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    regr_slope,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from furrow.functions.numbers import snap_to_zero


def varies(value: Column | str) -> Column:
    """Return whether a group has multiple distinct values. A zero-variance check is prone to rounding error."""
    return F.min(value) < F.max(value)


def slope(y: str, x: str) -> Column:
    """Return the least-squares regression slope of `y` on `x`."""
    return when(varies(x), snap_to_zero(regr_slope(y, x)))


def correlation(y: str, x: str) -> Column:
    """Return the Pearson correlation coefficient."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        varies(x) & varies(y), snap_to_zero(try_divide(covar_pop(x, y), stddev_product))
    )


def error_metrics(
    prediction_col: str = "prediction", label_col: str = "yield"
) -> list[Column]:
    """Return single-pass `rmse`, `mae` and `r2` aggregates over rows with a non-null prediction."""
    actual = when(col(prediction_col).isNotNull(), col(label_col))
    error = col(label_col) - col(prediction_col)
    mse = avg(error * error)
    return [
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        when(varies(actual), 1 - try_divide(mse, var_pop(actual))).alias("r2"),
    ]
