"""Reconciliation of tables that should contain the same prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull, when

from pricelake.functions.dates import month_start
from pricelake.functions.values import prices_differ
from pricelake.operators.key_filters import possible_matches
from pricelake.schema import NAME_KEY, PRICE_KEY, PRICE_COLUMNS


def reconcile_bronze_with_facts(bronze: DataFrame, facts: DataFrame) -> DataFrame:
    """Count the price keys per month that are missing, stale, extra or matching in the denormalized facts."""
    finding = (
        when(isnull("source_batch_id"), "bronze_only")
        .when(isnull("batch_id"), "fact_only")
        .when(prices_differ("bronze", "fact"), "prices_differ")
        .when(expr("batch_id != source_batch_id"), "batch_differs")
        .otherwise("equal")
    )
    modal_sums = (
        expr(
            f"cast(coalesce(sum({side}.modal_price), 0) as decimal(28,2)) as {side}_modal_sum"
        )
        for side in ("bronze", "fact")
    )
    joined = bronze.alias("bronze").join(facts.alias("fact"), list(PRICE_KEY), "full")
    return joined.groupBy(month_start(), finding.alias("finding")).agg(
        count("*").alias("key_count"), *modal_sums
    )


def reconcile_lenient_with_strict(lenient: DataFrame, strict: DataFrame) -> DataFrame:
    """Return lenient rows with no commodity code, no strict row matching their price key, or mismatched prices."""
    candidates = possible_matches(strict, lenient, lenient.count(), PRICE_KEY)
    matches = candidates.selectExpr(
        *PRICE_KEY, *PRICE_COLUMNS, "true as matched"
    ).alias("strict")
    finding = (
        when(isnull("commodity_code"), "no_code")
        .when(isnull("matched"), "not_in_strict")
        .when(prices_differ("lenient", "strict"), "prices_differ")
    )
    compared = (
        lenient.alias("lenient")
        .join(matches, list(PRICE_KEY), "left")
        .select(
            *NAME_KEY,
            "commodity_code",
            finding.alias("finding"),
            col("lenient.modal_price").alias("lenient_modal_price"),
            col("strict.modal_price").alias("strict_modal_price"),
        )
    )
    return compared.filter("finding is not null")
