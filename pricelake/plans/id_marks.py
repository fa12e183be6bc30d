"""High-water marks for the fact id columns, stored in a control table so that loads avoid scanning the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pricelake.schema import FACT, TableSpec
from pricelake.sources.lakehouse import Lakehouse

ID_COLUMNS = ("arrival_id", "market_sk", "commodity_sk", "variety_sk")
ID_MARKS = TableSpec(
    "star_id_marks", ", ".join(f"{name} bigint not null" for name in ID_COLUMNS), key=()
)


def get_high_water_mark_source(lake: Lakehouse) -> TableSpec:
    """Return the table to read high-water marks from: the control table, or the fact table if none are saved yet."""
    return ID_MARKS if lake.table(ID_MARKS).version() else FACT


def get_max_fact_ids(lake: Lakehouse) -> DataFrame:
    """Return the maximum of each id column, or null, as a single row of literals that load steps can reuse."""
    source_df = lake.read(get_high_water_mark_source(lake))
    return _to_single_row_df(
        lake,
        source_df.selectExpr(*(f"max({name}) as {name}" for name in ID_COLUMNS))
        .first()
        .asDict(),
    )


def read_high_water_marks(
    lake: Lakehouse, fact_ids: DataFrame | None = None
) -> dict[str, int]:
    """Return the maximum of each id column, or 0. Pass `fact_ids` from `get_max_fact_ids` to avoid a second read."""
    source_df = (
        lake.read(get_high_water_mark_source(lake)) if fact_ids is None else fact_ids
    )
    return (
        source_df.selectExpr(
            *(f"coalesce(max({name}), 0) as {name}" for name in ID_COLUMNS)
        )
        .first()
        .asDict()
    )


def save_high_water_marks(lake: Lakehouse, high_water_marks: dict[str, int]) -> None:
    """Save the high-water marks. Call this before writing the facts, so a crash can only leave a gap in the ids."""
    lake.table(ID_MARKS).replace(_to_single_row_df(lake, high_water_marks))


def _to_single_row_df(lake: Lakehouse, ids: dict[str, int | None]) -> DataFrame:
    columns = {name: lit(value).cast("bigint") for name, value in ids.items()}
    return lake.spark.range(1, numPartitions=1).withColumns(columns)
