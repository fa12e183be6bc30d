"""Builders for small test datasets. All names and prices are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pricelake.schema import BRONZE, FEED_PAGES, FEED_RECORDS, TableSpec
from pricelake.sources.lakehouse import Lakehouse, WriteResult

FIXED_TIMESTAMP = datetime(2025, 3, 10, 12, tzinfo=timezone.utc)
START_DATE = date(2024, 1, 1)


def make_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema.toNullable()))


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows))


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    spec = TableSpec("test", ddl, key=())
    return make_df(spark, spec, (dict(zip(spec.columns, row)) for row in rows))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(f"{amount:.2f}")


def record(**overrides) -> dict:
    """Build a valid record in the API's format."""
    return {
        "State": "North",
        "District": "Hill",
        "Market": "Central",
        "Commodity": "Onion",
        "Variety": "Red",
        "Grade": "Fair",
        "Arrival_Date": "28/12/2024",
        "Min_Price": "1000",
        "Max_Price": "1400",
        "Modal_Price": "1200",
        "Commodity_Code": "23",
        **overrides,
    }


def page(offset: int, records: list, feed: str = "main", **envelope) -> dict:
    """Build a successful API response."""
    return make_response(
        json.dumps({"status": "ok", **envelope, "records": records}), offset, feed
    )


def make_response(
    body: str | None, offset: int = 0, feed: str = "main", http_status: int | None = 200
) -> dict:
    return {
        "feed_name": feed,
        "offset_start": offset,
        "http_status": http_status,
        "body": body,
    }


def make_fetch_rows(responses: Iterable[dict], first_id: int = 1) -> list[dict]:
    return [
        {"fetch_id": n, "limit_used": 4, "fetched_at": FIXED_TIMESTAMP, **row}
        for n, row in enumerate(responses, first_id)
    ]


def fetches(spark: SparkSession, *responses: dict) -> DataFrame:
    """Build a DataFrame of fetches from responses given in arrival order."""
    return make_df(spark, FEED_PAGES, make_fetch_rows(responses))


def make_raw_row(src_offset: int, page_size: int = 4, **overrides) -> dict:
    """Build a flat text record at the given feed offset."""
    offsets = {
        "src_offset": src_offset,
        "offset_start": src_offset - src_offset % page_size,
    }
    fields = {name.lower(): value for name, value in record(**overrides).items()}
    return {
        **offsets,
        "limit_used": page_size,
        "received_at": FIXED_TIMESTAMP,
        **fields,
    }


def raw_records(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, FEED_RECORDS, rows)


def make_bronze_row(day: int = 0, price: float | None = 100, **overrides) -> dict:
    return {
        "state": "North",
        "district": "Hill",
        "market": "Central",
        "commodity": "Onion",
        "variety": "Red",
        "grade": "Fair",
        "arrival_date": START_DATE + timedelta(int(day)),
        "min_price": money(price),
        "max_price": money(price),
        "modal_price": money(price),
        "commodity_code": 23,
        "batch_id": 1,
        **overrides,
    }


def make_series_rows(prices: Iterable[float | None], **overrides) -> list[dict]:
    """Build one bronze row per day, starting at START_DATE."""
    return [
        make_bronze_row(day, price, **overrides) for day, price in enumerate(prices)
    ]


def bronze(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, BRONZE, rows)


def count_rows_written(
    lake: Lakehouse, spec: TableSpec, write_result: WriteResult
) -> int:
    """Count the rows written to disk by a write, including rewritten unchanged rows."""
    return lake.spark.read.parquet(
        f"{lake.root}/{spec.name}/write={write_result.version:06d}.*"
    ).count()
