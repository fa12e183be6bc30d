"""Read and write raw records as JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.schema import FEED_RECORDS

_MICROSECOND_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_record_files(records_df: DataFrame, folder: str) -> None:
    """Write raw records, unmodified, to a new landing directory."""
    records_df.select(*FEED_RECORDS.columns).write.json(
        folder, timestampFormat=_MICROSECOND_TIMESTAMP
    )


def read_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed records with all eleven source fields as strings. Malformed JSON fails the read."""
    return spark.read.json(folder, schema=FEED_RECORDS.schema, mode="FAILFAST")
