"""Shared helpers for the price analyses.

Bronze holds one row per series and day, so series size is bounded by the date range regardless of table
size, and a window partitioned by series is safe. Commodities, states and districts have no such bound,
so they are only aggregated, with the results joined back.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, expr

from pricelake.schema import SERIES

ZERO_TOLERANCE = 1e-9


def filter_valid_prices(df: DataFrame) -> DataFrame:
    """Keep rows with a positive modal price. Ingestion accepts null, zero and negative prices."""
    return df.filter("modal_price > 0")


def price() -> Column:
    """Return the modal price as a double."""
    return expr("double(modal_price)")


def mean_price() -> Column:
    """Return the mean modal price at double precision; a decimal average would keep only six decimal places."""
    return avg(price())


def series_date_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date. Range frames are measured in calendar days."""
    return Window.partitionBy(*SERIES).orderBy("arrival_date")


def snap_to_zero(column_name: str) -> Column:
    """Replace values within ZERO_TOLERANCE of zero with zero to suppress floating-point noise."""
    return expr(
        f"if(abs({column_name}) < {ZERO_TOLERANCE}, 0d, {column_name}) as {column_name}"
    )
