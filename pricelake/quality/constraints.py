"""Database-style constraint checks run as jobs: column rules, unique keys and foreign keys."""

from collections.abc import Callable
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    lit,
    split,
    struct,
    to_json,
)

from pricelake.operators.key_filters import find_duplicate_candidates
from pricelake.operators.records import (
    invalid_sql,
    cast_fields,
    get_valid_records,
    drop_redelivered_records,
)
from pricelake.schema import (
    AUDIT,
    BRONZE,
    DIM_COMMODITY,
    DIM_DATE,
    DIM_MARKET,
    DIM_VARIETY,
    FACT,
    FIELDS,
    NAME_COLUMNS,
    PRICE_KEY,
    RAW_FIELDS_DDL,
    STORED_TABLES,
    TableSpec,
)
from pricelake.sources.lakehouse import Lakehouse
from pricelake.sources.scratch import materialize

# SQL predicates that are true when a typed record violates a bronze rule, keyed by (column, rule).
COLUMN_RULES = {
    **{(field, "not_null"): f"raw.{field} is null" for field in PRICE_KEY},
    **{
        (field, "max_length" if field in NAME_COLUMNS else "valid_type"): invalid_sql(
            field
        )
        for field in FIELDS
    },
}

RULE_VIOLATIONS = TableSpec(
    "rule_violations",
    f"src_offset bigint not null, {RAW_FIELDS_DDL}, broken_rules array<string> not null",
    key=("src_offset",),
)

UNIQUE_KEYS = (
    *((spec, spec.key) for spec in STORED_TABLES),
    (DIM_COMMODITY, ("commodity_sk",)),
    (DIM_MARKET, ("market_sk",)),
    (DIM_VARIETY, ("variety_sk",)),
    (DIM_DATE, ("date_id",)),
    (FACT, ("arrival_id",)),
)


class ForeignKey(NamedTuple):
    """A constraint requiring every value of a child column to exist in a parent column."""

    child: TableSpec
    column: str
    parent: TableSpec
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey(BRONZE, "batch_id", AUDIT, "batch_id"),
    ForeignKey(DIM_VARIETY, "commodity_sk", DIM_COMMODITY, "commodity_sk"),
    ForeignKey(FACT, "date_id", DIM_DATE, "date_id"),
    ForeignKey(FACT, "market_sk", DIM_MARKET, "market_sk"),
    ForeignKey(FACT, "commodity_sk", DIM_COMMODITY, "commodity_sk"),
    ForeignKey(FACT, "variety_sk", DIM_VARIETY, "variety_sk"),
    ForeignKey(FACT, "source_batch_id", AUDIT, "batch_id"),
)

ORPHAN_ROWS = TableSpec(
    "orphan_rows",
    """child_table string not null, child_column string not null, orphan_key bigint not null,
    child_row string not null""",
    key=("child_table", "child_column", "child_row"),
)


def check_columns(records: DataFrame, lake: Lakehouse) -> DataFrame:
    """Write raw records that violate a column rule to `rule_violations` and return violation counts per rule."""
    rule_exprs = ", ".join(
        f"if({predicate}, '{field}:{rule}', null)"
        for (field, rule), predicate in COLUMN_RULES.items()
    )
    checked = cast_fields(records).selectExpr(
        "src_offset", "raw.*", f"concat_ws(',', {rule_exprs}) as broken"
    )
    violations = drop_redelivered_records(checked.filter("broken != ''")).withColumn(
        "broken_rules", split("broken", ",")
    )
    lake.table(RULE_VIOLATIONS).replace(violations)

    def build_summary_sql(field: str, rule: str) -> str:
        violation_offset = (
            f"if(array_contains(broken_rules, '{field}:{rule}'), src_offset, null)"
        )
        return f"""struct('{field}' as column_name, '{rule}' as rule,
            count({violation_offset}) as violations, min({violation_offset}) as first_offset)"""

    summary_exprs = ", ".join(
        build_summary_sql(field, rule) for field, rule in COLUMN_RULES
    )
    checked_records = (
        records.agg(count_distinct("src_offset")).scalar().alias("checked_records")
    )
    totals = lake.read(RULE_VIOLATIONS).selectExpr(f"inline(array({summary_exprs}))")
    return totals.select(
        "column_name", "rule", checked_records, "violations", "first_offset"
    )


def find_duplicate_price_keys(records: DataFrame) -> DataFrame:
    """Return price keys that occur in more than one valid raw row, including redelivered copies."""
    valid_records = materialize(
        get_valid_records(records).select(
            *PRICE_KEY, "src_offset", "offset_start", "grade"
        )
    )
    key_stats = (
        find_duplicate_candidates(valid_records, PRICE_KEY)
        .groupBy(*PRICE_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("src_offset").alias("record_count"),
            count_distinct("offset_start").alias("page_count"),
            count_distinct("grade").alias("grade_count"),
            F.min("src_offset").alias("first_offset"),
            F.max("src_offset").alias("last_offset"),
        )
    )
    return key_stats.filter("row_count > 1")


def check_unique_keys(lake: Lakehouse) -> DataFrame:
    """Count duplicate rows for each natural and surrogate key of the stored tables."""

    def count_duplicates(spec: TableSpec, key: tuple[str, ...]) -> DataFrame:
        key_counts = lake.read(spec).groupBy(*key).agg(count("*").alias("n"))
        return key_counts.selectExpr(
            f"'{spec.name}' as table_name",
            f"'{','.join(key)}' as key_columns",
            "coalesce(sum(n), 0) as table_rows",
            "coalesce(sum(n - 1), 0) as surplus_rows",
        )

    return reduce(
        DataFrame.union, (count_duplicates(spec, key) for spec, key in UNIQUE_KEYS)
    )


def check_foreign_keys(lake: Lakehouse) -> DataFrame:
    """Write rows without a parent to `orphan_rows` and return orphan counts per foreign key.

    Only the distinct values of each key are anti-joined with the parent tables. The few orphan keys are
    then looked up in a second scan, which avoids shuffling the child rows regardless of parent size.
    """
    keys_by_child = {
        child: list(keys)
        for child, keys in groupby(FOREIGN_KEYS, lambda key: key.child)
    }

    def union_child_results(
        build_result: Callable[..., DataFrame], *args: DataFrame
    ) -> DataFrame:
        return reduce(
            DataFrame.union,
            (
                build_result(lake, child, keys, *args)
                for child, keys in keys_by_child.items()
            ),
        )

    orphan_keys = materialize(union_child_results(_find_orphan_keys))
    lake.table(ORPHAN_ROWS).replace(union_child_results(_find_orphan_rows, orphan_keys))
    orphan_stats = orphan_keys.groupBy("child_table", "child_column").agg(
        F.sum("count").alias("orphan_rows"),
        count("*").alias("orphan_keys"),
        F.min("orphan_key").alias("smallest_orphan"),
    )
    report = union_child_results(_count_child_rows).join(
        orphan_stats, ["child_table", "child_column"], "left"
    )
    return report.fillna(0, ["orphan_rows", "orphan_keys"])


def _find_orphan_keys(
    lake: Lakehouse, child: TableSpec, keys: list[ForeignKey]
) -> DataFrame:
    """Return a table's foreign key values that are missing from the parent, with the row `count` for each."""
    join_keys = ["child_column", "orphan_key"]
    key_counts = (
        lake.read(child)
        .unpivot([], [key.column for key in keys], *join_keys)
        .groupBy(*join_keys)
        .count()
    )
    parents = (
        lake.read(key.parent)
        .select(lit(key.column), key.parent_column)
        .toDF(*join_keys)
        for key in keys
    )
    orphan_keys = key_counts.join(
        reduce(DataFrame.union, parents), join_keys, "left_anti"
    )
    return orphan_keys.withColumn("child_table", lit(child.name))


def _find_orphan_rows(
    lake: Lakehouse, child: TableSpec, keys: list[ForeignKey], lost: DataFrame
) -> DataFrame:
    """Return child rows that match an orphan key in `lost`, as JSON, once per violated foreign key."""
    rows = lake.read(child)
    for key in keys:
        orphan_keys = lost.filter(
            f"child_table = '{child.name}' and child_column = '{key.column}'"
        )
        is_orphan = expr(f"{key.column} = lost_{key.column}")
        rows = rows.join(
            orphan_keys.selectExpr(f"orphan_key as lost_{key.column}"),
            is_orphan,
            "left",
        )
    stack_args = ", ".join(f"'{key.column}', lost_{key.column}" for key in keys)
    orphans = rows.filter(
        " or ".join(f"lost_{key.column} is not null" for key in keys)
    ).select(
        lit(child.name).alias("child_table"),
        to_json(struct(*child.columns)).alias("child_row"),
        expr(f"stack({len(keys)}, {stack_args}) as (child_column, orphan_key)"),
    )
    return orphans.filter("orphan_key is not null")


def _count_child_rows(
    lake: Lakehouse, child: TableSpec, keys: list[ForeignKey]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{child.name}', '{key.column}', '{key.parent.name}'" for key in keys
    )
    row_count = lake.read(child).agg(count("*").alias("child_rows"))
    return row_count.selectExpr(
        f"stack({len(keys)}, {stack_args}) as (child_table, child_column, parent_table)",
        "child_rows",
    )
