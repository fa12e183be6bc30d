"""Load the four insert-only dimensions. An existing member's attributes and surrogate key never change."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from pricelake.operators import star
from pricelake.operators.merge import filter_new_keys
from pricelake.operators.numbering import materialize_numbered
from pricelake.plans.id_marks import get_high_water_mark_source
from pricelake.plans.writes import append_absent
from pricelake.schema import (
    BRONZE,
    DIM_COMMODITY,
    DIM_DATE,
    DIM_MARKET,
    DIM_VARIETY,
    DIMENSIONS,
    TableSpec,
)
from pricelake.session import run_concurrently
from pricelake.sources.lakehouse import Lakehouse, WriteResult
from pricelake.sources.scratch import materialize_observing, scratch_scope

UNPLACED_VARIETIES = TableSpec(
    "unplaced_varieties",
    "commodity_code bigint not null, variety_name string not null",
    key=("commodity_code", "variety_name"),
)


def read_dimensions(lake: Lakehouse) -> star.Dimensions:
    """Read the current snapshot of the four dimensions."""
    return star.Dimensions(*map(lake.read, DIMENSIONS))


def _get_max_surrogate_keys(
    lake: Lakehouse, key_columns: Sequence[str], fact_ids: DataFrame | None = None
) -> dict[str, int]:
    """Return the maximum value of each surrogate key, or 0, in one pass over the tables that contain them.

    Foreign keys in referencing tables are included. Otherwise a new member could reuse a missing
    member's key and be joined to its orphaned rows.
    """
    tables = [
        *map(lake.read, DIMENSIONS),
        lake.read(get_high_water_mark_source(lake)) if fact_ids is None else fact_ids,
    ]
    tables_with_keys = [df for df in tables if set(key_columns) & set(df.columns)]
    keys_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables_with_keys
    )
    return (
        keys_df.selectExpr(
            *(f"coalesce(max({name}), 0) as {name}" for name in key_columns)
        )
        .first()
        .asDict()
    )


@scratch_scope()
def _add_members(
    lake: Lakehouse,
    spec: TableSpec,
    members: DataFrame,
    surrogate: str,
    after: int | None,
) -> WriteResult:
    """Append new members with surrogate keys above the current maximum. Pass that maximum as `after` if known."""
    table = lake.table(spec)
    new_members_df = filter_new_keys(
        members, table.read(), spec.key
    ).sortWithinPartitions(*spec.key)
    (numbered_df, metrics), max_key = run_concurrently(
        lake.spark,
        lambda: materialize_numbered(new_members_df, surrogate, count=count("*")),
        lambda: (
            _get_max_surrogate_keys(lake, [surrogate])[surrogate]
            if after is None
            else after
        ),
    )
    return (
        table.append(numbered_df.withColumn(surrogate, col(surrogate) + max_key))
        if metrics["count"]
        else WriteResult()
    )


def load_commodities(
    bronze: DataFrame, lake: Lakehouse, after: int | None = None
) -> WriteResult:
    """Insert new commodity codes that have a name in bronze."""
    return _add_members(
        lake, DIM_COMMODITY, star.build_commodity_members(bronze), "commodity_sk", after
    )


def load_markets(
    bronze: DataFrame, lake: Lakehouse, after: int | None = None
) -> WriteResult:
    """Insert new markets from bronze."""
    return _add_members(
        lake, DIM_MARKET, star.build_market_members(bronze), "market_sk", after
    )


def load_varieties(
    bronze: DataFrame, lake: Lakehouse, after: int | None = None
) -> WriteResult:
    """Insert new varieties from bronze whose commodity exists in the commodity dimension."""
    members = star.build_variety_members(bronze, lake.read(DIM_COMMODITY))
    return _add_members(
        lake,
        DIM_VARIETY,
        members.filter("commodity_sk is not null"),
        "variety_sk",
        after,
    )


def report_unplaced_varieties(bronze: DataFrame, lake: Lakehouse) -> WriteResult:
    """Overwrite `unplaced_varieties` with the varieties that cannot be loaded due to an unknown commodity code."""
    members = star.build_variety_members(bronze, lake.read(DIM_COMMODITY))
    return lake.table(UNPLACED_VARIETIES).replace(
        members.filter("commodity_sk is null")
    )


def load_dates(bronze: DataFrame, lake: Lakehouse) -> WriteResult:
    """Insert the missing dates between the earliest and latest `arrival_date`."""
    return append_absent(lake.table(DIM_DATE), star.build_date_members(bronze))


@scratch_scope()
def load_dimensions(
    bronze: DataFrame,
    lake: Lakehouse,
    counts: dict[str, int],
    gapless: bool = False,
    fact_ids: DataFrame | None = None,
) -> list[str]:
    """Load all four dimensions in one pass over the bronze rows and return those rows' daily partitions.

    The loads run concurrently, except that varieties run after commodities. Each load records its inserted row count
    in `counts` by table name as it finishes, so the count is available even if another load fails. `gapless` also
    fills the date dimension between the incoming and existing dates. For `fact_ids`, see
    `id_marks.read_high_water_marks`.
    """
    (members, metrics), max_keys = run_concurrently(
        lake.spark,
        lambda: materialize_observing(
            star.extract_dimension_attributes(bronze),
            days=lake.table(BRONZE).partitions_of(),
        ),
        lambda: _get_max_surrogate_keys(
            lake, ["commodity_sk", "market_sk", "variety_sk"], fact_ids
        ),
    )

    def load_product_dimensions() -> None:
        counts[DIM_COMMODITY.name] = load_commodities(
            members, lake, max_keys["commodity_sk"]
        ).inserted
        counts[DIM_VARIETY.name] = load_varieties(
            members, lake, max_keys["variety_sk"]
        ).inserted

    def load_market_dimension() -> None:
        counts[DIM_MARKET.name] = load_markets(
            members, lake, max_keys["market_sk"]
        ).inserted

    def load_date_dimension() -> None:
        all_dates_df = members.select("arrival_date").union(
            lake.read(DIM_DATE).select("full_date")
        )
        counts[DIM_DATE.name] = load_dates(
            all_dates_df if gapless else members, lake
        ).inserted

    run_concurrently(
        lake.spark, load_product_dimensions, load_market_dimension, load_date_dimension
    )
    return metrics["days"]
