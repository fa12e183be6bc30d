"""Streaming jobs that process the flat text records of a single feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators.merge import MergeRule
from pricelake.operators.records import deduplicate_within_pages, get_valid_records
from pricelake.operators.revisions import find_large_revisions
from pricelake.plans.record_load import StagedRecords, current_last, earliest_first
from pricelake.plans.writes import Batch, merge_into, stage_batch
from pricelake.schema import (
    ARRIVAL_DAY,
    BRONZE,
    LABEL_COLUMNS,
    PRICE_KEY,
    PRICE_KEY_DDL,
    PRICE_TYPE,
    PRICE_COLUMNS,
    PRICES_DDL,
    TableSpec,
)
from pricelake.session import run_concurrently
from pricelake.sources.lakehouse import Lakehouse
from pricelake.streaming.runner import StreamOptions, for_each_batch

_RANK_TYPE = "struct<page: bigint, position: bigint>"
_POSITION_DDL = "src_offset bigint not null, offset_start bigint not null"
_CURRENT_RULE = MergeRule(PRICE_KEY, update=PRICE_COLUMNS, keep=LABEL_COLUMNS)

CURRENT_PRICES = TableSpec(
    "current_prices",
    f"""{PRICE_KEY_DDL}, commodity string, grade string, {PRICES_DDL},
    first_rank {_RANK_TYPE} not null, last_rank {_RANK_TYPE} not null""",
    key=PRICE_KEY,
    partition_by=ARRIVAL_DAY,
)

# Streaming state: the latest prices for each key seen so far, and the position of their source record.
_STATE_DDL = f"{PRICE_KEY_DDL}, {PRICES_DDL}, last_rank {_RANK_TYPE} not null"
_STATE_RULE = MergeRule(PRICE_KEY, update=PRICE_COLUMNS)
SUMMARIZED_PRICES = TableSpec("summarized_prices", _STATE_DDL, PRICE_KEY, ARRIVAL_DAY)
WATCHED_PRICES = TableSpec("watched_prices", _STATE_DDL, PRICE_KEY, ARRIVAL_DAY)

DAILY_PRICES = TableSpec(
    "daily_prices",
    f"""commodity_code bigint not null, arrival_date date not null, price_keys bigint not null,
    priced_keys bigint not null, avg_modal_price double, low_modal_price {PRICE_TYPE},
    high_modal_price {PRICE_TYPE}""",
    key=("commodity_code", "arrival_date"),
    partition_by=ARRIVAL_DAY,
)

REVISION_ALERTS = TableSpec(
    "revision_alerts",
    f"{_POSITION_DDL}, {PRICE_KEY_DDL}, old_price {PRICE_TYPE} not null, new_price {PRICE_TYPE} not null",
    key=("src_offset",),
)


def keep_current_prices(
    records: DataFrame, options: StreamOptions, lake: Lakehouse
) -> StreamingQuery:
    """Upsert valid records into `current_prices` and quarantine invalid ones.

    Rows store their source positions in the feed, so late, duplicate, split
    or out-of-order pages do not change the result.
    """
    current_table = lake.table(CURRENT_PRICES)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        staged = StagedRecords.of(batch_df)
        run_concurrently(
            lake.spark,
            lambda: staged.quarantine(lake),
            lambda: merge_into(
                current_table,
                staged.valid,
                _CURRENT_RULE,
                earliest_first(),
                current_last(),
            ),
        )

    return for_each_batch(records, process_batch, options)


def keep_daily_prices(
    records: DataFrame, options: StreamOptions, lake: Lakehouse
) -> StreamingQuery:
    """Maintain the count, mean, min and max of current prices per commodity and day in `daily_prices`.

    A running min or max cannot retract a corrected price, so each key's current price is stored in
    `summarized_prices`, and the days affected by a micro-batch are recomputed from that table.
    """
    state_table = lake.table(SUMMARIZED_PRICES)
    summary_table = lake.table(DAILY_PRICES)
    rule = MergeRule.replacing_all(DAILY_PRICES)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        staged = stage_batch(state_table, get_valid_records(batch_df))
        if merge_into(state_table, staged, _STATE_RULE, current_last()).affected:
            affected_df = staged.possible_matches(
                state_table.read(staged.partitions), rule.key
            )
            merge_into(
                summary_table,
                stage_batch(summary_table, _summarize_daily_prices(affected_df)),
                rule,
            )

    return for_each_batch(records, process_batch, options)


def _summarize_daily_prices(prices_df: DataFrame) -> DataFrame:
    valid_price = expr("if(modal_price > 0, modal_price, null)")
    return prices_df.groupBy(*DAILY_PRICES.key).agg(
        count("*").alias("price_keys"),
        count(valid_price).alias("priced_keys"),
        avg(valid_price.cast("double")).alias("avg_modal_price"),
        F.min(valid_price).alias("low_modal_price"),
        F.max(valid_price).alias("high_modal_price"),
    )


def alert_on_revisions(
    records: DataFrame, options: StreamOptions, lake: Lakehouse
) -> StreamingQuery:
    """Append to `revision_alerts` whenever a page changes a known modal price by more than 20%.

    Pages must arrive complete and in ascending offset order. A key's known price is the latest seen by the stream,
    stored in `watched_prices`, falling back to bronze. Alerts are written first, with the micro-batch's tag,
    so a replay does not duplicate them.
    """
    alerts_table = lake.table(REVISION_ALERTS)
    state_table = lake.table(WATCHED_PRICES)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        staged = stage_batch(
            state_table, deduplicate_within_pages(get_valid_records(batch_df))
        )
        if alerts_table.read_tagged(batch_tag) is None:
            num_pages = staged.rows.select("offset_start").distinct().count()
            alerts_table.append(
                find_large_revisions(
                    staged.rows, _get_known_prices(staged, lake), num_pages
                ),
                batch_tag,
            )
        merge_into(state_table, staged, _STATE_RULE, current_last())

    return for_each_batch(records, process_batch, options)


def _get_known_prices(batch: Batch, lake: Lakehouse) -> DataFrame:
    state_df, bronze_df = (
        lake.table(spec)
        .read(batch.partitions)
        .select(*PRICE_KEY, *PRICE_COLUMNS, lit(spec != BRONZE).alias("newer"))
        for spec in (WATCHED_PRICES, BRONZE)
    )
    candidates_df = batch.possible_matches(state_df.union(bronze_df), PRICE_KEY)
    return candidates_df.groupBy(*PRICE_KEY).agg(
        *(max_by(column, "newer").alias(column) for column in PRICE_COLUMNS)
    )
