"""Price revision tracking across pages.

`records` must be deduplicated to at most one row per page and price key, so `num_pages` bounds the
history length of any key. `stored` holds the prices that were in effect before these records.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, struct

from pricelake.operators.key_filters import possible_matches
from pricelake.operators.ordered import KeyOrder
from pricelake.operators.skew import join_summary
from pricelake.schema import PRICE_KEY, PRICE_COLUMNS
from pricelake.sources.scratch import materialize


def with_replaced_prices(
    records: DataFrame, stored: DataFrame, num_pages: int
) -> DataFrame:
    """Add the `prices` and `replaced` structs to deduplicated page records.

    Each record replaces the prices from the previous page that contains its key. A key's first record replaces
    the stored prices, as flagged by `replaces_stored`. `replaced` is null if there are no prior prices.
    """
    df = records.withColumn("prices", struct(*PRICE_COLUMNS))
    df = KeyOrder(PRICE_KEY, "offset_start", longest=num_pages).with_previous(
        df, "prices", "previous"
    )
    return (
        join_summary(
            df,
            stored.select(*PRICE_KEY, struct(*PRICE_COLUMNS).alias("stored")),
            PRICE_KEY,
            "left",
        )
        .withColumn("replaced", coalesce("previous", "stored"))
        .withColumn("replaces_stored", expr("previous is null and stored is not null"))
        .drop("previous", "stored")
    )


def build_revision_history(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Build the version history of each key whose prices changed, with page offsets as the validity range.

    A page with unchanged prices does not create a version. The stored version has a null `from_offset`,
    and the current version has a null `to_offset`.
    """
    records = materialize(records.select("offset_start", *PRICE_KEY, *PRICE_COLUMNS))
    row_count, num_pages = records.selectExpr(
        "count(*)", "count(distinct offset_start)"
    ).first()
    stored = possible_matches(stored, records, row_count, PRICE_KEY)
    # A key's first record also emits the stored version, ordered immediately before it.
    versions_sql = """inline(array(
        struct(replaces_stored as counts, true as is_first, offset_start - 1 as place,
            bigint(null) as from_offset, replaced as prices),
        struct(not prices <=> replaced as counts, replaced is null as is_first, offset_start as place,
            offset_start as from_offset, prices)))"""
    versions = (
        with_replaced_prices(records, stored, num_pages)
        .selectExpr(*PRICE_KEY, versions_sql)
        .filter("counts")
    )
    key_order = KeyOrder(PRICE_KEY, "place", longest=num_pages + 1)
    revised = key_order.with_next(versions, "from_offset", "to_offset").filter(
        "not is_first or to_offset is not null"
    )
    return key_order.with_running_total(revised, "1", "version_no").selectExpr(
        *PRICE_KEY,
        "int(version_no) as version_no",
        "prices.*",
        "from_offset",
        "to_offset",
    )


def find_large_revisions(
    records: DataFrame, stored: DataFrame, num_pages: int, threshold_pct: int = 20
) -> DataFrame:
    """Return `old_price` and `new_price` where a positive modal price changes by more than `threshold_pct` percent."""
    revisions = with_replaced_prices(records, stored, num_pages).selectExpr(
        "src_offset",
        "offset_start",
        *PRICE_KEY,
        "replaced.modal_price as old_price",
        "modal_price as new_price",
    )
    return revisions.filter(
        f"old_price > 0 and abs(new_price - old_price) * 100 > old_price * {threshold_pct}"
    )
