"""Streaming price anomaly scoring with isolation forests pretrained on bronze data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log
from pyspark.sql.streaming import StreamingQuery

from pricelake.analytics.anomalies import series_medians
from pricelake.analytics.forest import (
    FORESTS,
    SAMPLES_PER_TREE,
    train_forests,
    with_anomaly_score,
)
from pricelake.analytics.prices import filter_valid_prices
from pricelake.functions.values import cents
from pricelake.operators.merge import filter_new_keys
from pricelake.operators.records import get_distinct_valid_records
from pricelake.schema import (
    PRICE_KEY,
    PRICE_KEY_DDL,
    PRICE_TYPE,
    SERIES,
    SERIES_DDL,
    TableSpec,
)
from pricelake.sources.lakehouse import Lakehouse
from pricelake.sources.scratch import materialize_observing
from pricelake.streaming.runner import StreamOptions, for_each_batch

_FEATURES = ["log_ratio"]

SERIES_MEDIANS = TableSpec(
    "series_medians", f"{SERIES_DDL}, median_cents double not null", key=SERIES
)

ANOMALY_SCORES = TableSpec(
    "anomaly_scores",
    f"""src_offset bigint not null, {PRICE_KEY_DDL}, modal_price {PRICE_TYPE} not null, series_ratio double,
    anomaly_score double""",
    key=("src_offset",),
)


def _with_median_ratio(df: DataFrame, medians_df: DataFrame) -> DataFrame:
    df = filter_valid_prices(df).join(medians_df, list(SERIES), "left")
    df = df.withColumn("series_ratio", cents("modal_price") / col("median_cents"))
    return df.withColumn("log_ratio", log("series_ratio"))


def train_models(bronze_df: DataFrame, lake: Lakehouse) -> None:
    """Save series medians and an isolation forest on log price-to-median ratios for each commodity with enough rows."""
    lake.table(SERIES_MEDIANS).replace(series_medians(bronze_df))
    ratios_df = _with_median_ratio(bronze_df, lake.read(SERIES_MEDIANS))
    lake.table(FORESTS).replace(
        train_forests(ratios_df, _FEATURES, PRICE_KEY, min_rows=SAMPLES_PER_TREE)
    )


def score_records(
    records: DataFrame, options: StreamOptions, lake: Lakehouse
) -> StreamingQuery:
    """Score valid, priced records with the models loaded at startup and append each to `anomaly_scores` once."""
    medians_df = lake.read(SERIES_MEDIANS)
    forests_df = lake.read(FORESTS)
    scores_table = lake.table(ANOMALY_SCORES)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        features_df = _with_median_ratio(
            get_distinct_valid_records(batch_df), medians_df
        )
        features_df, offset_range = materialize_observing(
            features_df.select(
                "src_offset", *PRICE_KEY, "modal_price", "series_ratio", *_FEATURES
            ),
            first=F.min("src_offset"),
            last=F.max("src_offset"),
        )
        # Filter by offset range so Parquet statistics can skip files from other micro-batches.
        existing_df = scores_table.read().filter(
            col("src_offset").between(offset_range["first"], offset_range["last"])
        )
        scored_df = with_anomaly_score(
            features_df, forests_df, _FEATURES, ANOMALY_SCORES.key
        )
        scores_table.append(filter_new_keys(scored_df, existing_df, ANOMALY_SCORES.key))

    return for_each_batch(records, process_batch, options)
