"""Bootstrap a lakehouse from existing data and collect table statistics."""

import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from pricelake.operators.sizing import estimated_bytes
from pricelake.plans.writes import MIN_DAY_BYTES
from pricelake.schema import STORED_TABLES, TableSpec
from pricelake.session import run_concurrently
from pricelake.sources.lakehouse import Lakehouse

_DAYS_OF_HISTORY = 1_000


def bootstrap(
    lake: Lakehouse, folder: str, specs: Sequence[TableSpec] = STORED_TABLES
) -> list[str]:
    """Create each missing table from `<folder>/<name>.parquet` and return the names of the tables created.

    Existing tables are skipped. Data that does not match its table's schema is rejected, and that
    table is not created.
    """

    def create_table(spec: TableSpec) -> str:
        source_df = lake.spark.read.parquet(f"{folder}/{spec.name}.parquet")
        lake.table(spec).create(
            source_df,
            by_day=estimated_bytes(source_df) >= _DAYS_OF_HISTORY * MIN_DAY_BYTES,
        )
        return spec.name

    return run_concurrently(
        lake.spark,
        *(
            partial(create_table, spec)
            for spec in specs
            if not lake.table(spec).exists()
        ),
    )


def collect_table_stats(
    lake: Lakehouse, specs: Sequence[TableSpec] = STORED_TABLES
) -> DataFrame:
    """Return the column, row and null counts of each table, reading it through the Spark catalog."""
    prefix = f"lake_{uuid.uuid5(uuid.NAMESPACE_URL, lake.root).hex}_"
    lake.register_views(*specs, prefix=prefix)

    def compute_stats(spec: TableSpec) -> DataFrame:
        column_count = len(spec.columns)
        non_null_count_sql = " + ".join(f"count({name})" for name in spec.columns)
        return lake.spark.table(prefix + spec.name).selectExpr(
            f"'{spec.name}' as table_name",
            f"{column_count} as column_count",
            "count(*) as row_count",
            f"count(*) * {column_count} - ({non_null_count_sql}) as null_cells",
        )

    return reduce(DataFrame.union, map(compute_stats, specs))
