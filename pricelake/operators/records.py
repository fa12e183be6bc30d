"""Type casting, validation and deduplication of raw text records.

A parsed record has the eleven fields as typed columns and their original text in the `raw` struct. A
field is invalid if its raw value is non-null but cannot be parsed.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from pricelake.functions.evaluation import evaluate_once
from pricelake.functions.values import parse_code, parse_date, parse_name, parse_price
from pricelake.operators.sizing import repartition_if_small
from pricelake.schema import (
    FIELDS,
    NAME_KEY,
    NAME_COLUMNS,
    PRICE_KEY,
    PRICE_COLUMNS,
    SOURCE_LABEL,
)

PARSERS = {
    **dict.fromkeys(NAME_COLUMNS, parse_name),
    **dict.fromkeys(PRICE_COLUMNS, parse_price),
    "arrival_date": parse_date,
    "commodity_code": parse_code,
}


def drop_redelivered_records(records: DataFrame) -> DataFrame:
    """Deduplicate redelivered records. Rows with the same `src_offset` are exact duplicates."""
    return first_per_key(records, ["src_offset"], "src_offset")


def cast_fields(records: DataFrame) -> DataFrame:
    """Cast the eleven string fields, preserving their original values in `raw`. Other columns pass through."""
    passthrough_cols = [name for name in records.columns if name not in FIELDS]
    values = struct(*(PARSERS[name](col(name)).alias(name) for name in FIELDS))
    parsed = records.select(
        *passthrough_cols,
        struct(*FIELDS).alias("raw"),
        evaluate_once(values).alias("values"),
    )
    return parsed.select(*passthrough_cols, "raw", "values.*")


def parse_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Deduplicate records and parse the given fields, counting parse failures in `invalid_values`."""
    parsed = drop_redelivered_records(records).select(
        "src_offset",
        struct(*fields).alias("raw"),
        *(PARSERS[name](col(name)).alias(name) for name in fields),
    )
    invalid_count_sql = " + ".join(f"int({invalid_sql(name)})" for name in fields)
    return parsed.selectExpr(
        "src_offset", *fields, f"{invalid_count_sql} as invalid_values"
    )


def invalid_sql(field: str, lenient: bool = False) -> str:
    """Return the SQL predicate for an invalid field. Lenient mode treats an empty price as missing."""
    not_blank = f" and raw.{field} != ''" if lenient and field in PRICE_COLUMNS else ""
    return f"({field} is null and raw.{field} is not null{not_blank})"


def validate_records(records: DataFrame, lenient: bool = False) -> DataFrame:
    """Cast raw records and add `is_valid`, plus a comma-separated `bad_fields` list for invalid records.

    A field fails if it is invalid or is a null key field. The key is the price key, or the name key in lenient mode.
    """
    key_cols = NAME_KEY if lenient else PRICE_KEY
    predicates = {
        field: f"{field} is null" if field in key_cols else invalid_sql(field, lenient)
        for field in FIELDS
    }
    bad_fields_sql = ", ".join(
        f"if({condition}, '{field}', null)" for field, condition in predicates.items()
    )
    validated = cast_fields(records).withColumn(
        "is_valid", expr(f"not ({' or '.join(predicates.values())})")
    )
    return validated.withColumn(
        "bad_fields", expr(f"if(is_valid, null, concat_ws(',', {bad_fields_sql}))")
    )


def filter_accepted(validated_records: DataFrame) -> DataFrame:
    """Keep the valid records and drop the validation columns."""
    return validated_records.filter("is_valid").drop("raw", "bad_fields", "is_valid")


def get_valid_records(records: DataFrame) -> DataFrame:
    """Cast raw records and return those that pass strict validation, including redelivered duplicates."""
    return filter_accepted(validate_records(repartition_if_small(records)))


def get_distinct_valid_records(records: DataFrame) -> DataFrame:
    """Like `get_valid_records`, but drop redelivered duplicates, for callers that do not group the records later."""
    return filter_accepted(validate_records(drop_redelivered_records(records)))


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key. Each task keeps only its local first row, so hot keys shuffle little data."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def deduplicate_within_pages(records: DataFrame) -> DataFrame:
    """Keep a feed's first parsed record per page and price key. This also drops redelivered duplicates."""
    return first_per_key(records, ["offset_start", *PRICE_KEY], "src_offset")


def with_provenance(
    df: DataFrame, ingested_at: Column | datetime, source: str = SOURCE_LABEL
) -> DataFrame:
    """Add the `source_api` and `ingested_at` audit columns."""
    return df.withColumns({"source_api": lit(source), "ingested_at": lit(ingested_at)})
