"""Recover quarantined records into bronze when they can be repaired unambiguously."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricelake.functions.repairs import repair_code, repair_date, repair_price
from pricelake.plans.record_load import (
    DEFAULT_FEED,
    RECORD_QUARANTINE,
    StagedRecords,
    backfill_bronze,
)
from pricelake.schema import PRICE_COLUMNS
from pricelake.sources.lakehouse import Lakehouse

REPAIRS = {
    "arrival_date": repair_date,
    "commodity_code": repair_code,
    **dict.fromkeys(PRICE_COLUMNS, repair_price),
}


def recover_quarantined(lake: Lakehouse, feed_name: str = DEFAULT_FEED) -> DataFrame:
    """Repair a feed's quarantined records, backfill bronze with those that are now valid, and return them.

    A repaired record is treated as older than any bronze row with the same key, so only missing keys are inserted.
    The quarantine table retains the raw values, and the operation is idempotent.
    """
    quarantined_df = lake.read(RECORD_QUARANTINE).filter(col("feed_name") == feed_name)
    repaired_df = quarantined_df.withColumns(
        {field: repair(col(field)) for field, repair in REPAIRS.items()}
    )
    staged = StagedRecords.of(
        repaired_df.withColumnRenamed("bad_fields", "repaired_fields")
    )
    return backfill_bronze(staged, lake, feed_name)
