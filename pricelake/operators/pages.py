"""Parse landed API responses into pages, and pages into records.

A fetch is successful if its HTTP status is below 400 and its body is a JSON object with status `ok`.
The page for a given feed and offset is the first successful fetch.

Each body is parsed once, directly into records. Only the few that fail, such as malformed bodies or
those with non-object elements, go through a slower fallback parser.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    posexplode,
    posexplode_outer,
    row_number,
    transform,
    when,
)

from pricelake.functions.evaluation import evaluate_once, let
from pricelake.functions.json_text import (
    is_number_zero,
    json_source,
    json_type,
    json_value,
    mark_json,
    mark_json_fast,
    parse_object,
)
from pricelake.operators.records import validate_records, first_per_key, cast_fields
from pricelake.operators.sizing import repartition_if_small
from pricelake.schema import PAGE_KEY, PRICE_KEY, PRICE_COLUMNS, SOURCE_FIELDS
from pricelake.sources.scratch import materialize

SUCCESSFUL_FETCH_SQL = "outcome in ('ok', 'empty')"
UNKNOWN_ERROR = "Unknown error"

# Supported record schemas. Record values are marked JSON (see `functions.json_text`).
KNOWN_FIELDS_TYPE = f"struct<{', '.join(f'{name} string' for name in SOURCE_FIELDS)}>"
ALL_FIELDS_TYPE = "map<string, string>"
_RAW_TEXT_TYPE = "string"
_NO_FIELDS_TYPE = "struct<>"

_HEADER_DDL = "status string, total string"
_OUTCOME_SQL = """case when http_status is null then 'unanswered'
    when http_status >= 400 then 'http_error'
    when envelope is null then 'bad_json'
    when not envelope.status <=> 'ok' then 'api_error'
    when size(envelope.records) > 0 then 'ok'
    else 'empty' end"""


def _parse_irregular_envelope(record_type: str) -> Column:
    """Parse a body on the slow fallback path, which tolerates non-array `records` and non-object elements."""

    def parse_record(element: Column) -> Column:
        if record_type == _RAW_TEXT_TYPE:
            return element
        return from_json(when(element.startswith("{"), element), record_type)

    def with_parsed_records(envelope: Column) -> Column:
        records = envelope["records"]
        elements = from_json(when(records.startswith("["), records), "array<string>")
        return envelope.withField("records", transform(elements, parse_record))

    return let(
        parse_object(mark_json(col("body")), f"{_HEADER_DDL}, records string"),
        with_parsed_records,
    )


def _parse_fetches(fetches: DataFrame, record_type: str) -> DataFrame:
    """Add `outcome` to every fetch, and `total`, `record_count` and `records` to successful ones."""
    body = expr("if(http_status < 400, body, null)")
    envelope = coalesce(
        parse_object(col("document"), f"{_HEADER_DDL}, records array<{record_type}>"),
        when(body.isNotNull(), _parse_irregular_envelope(record_type)),
    )
    total_sql = (
        r"if(sent_total rlike r'\A[0-9]+\z', try_cast(sent_total as bigint), null)"
    )
    return (
        fetches.withColumn(
            "document", body if record_type == _NO_FIELDS_TYPE else mark_json_fast(body)
        )
        .withColumn("envelope", evaluate_once(envelope))
        .withColumns(
            {"outcome": expr(_OUTCOME_SQL), "sent_total": json_value("envelope.total")}
        )
        .withColumns(
            {
                "total": expr(
                    f"if({SUCCESSFUL_FETCH_SQL}, coalesce({total_sql}, 0), null)"
                ),
                "record_count": expr(
                    f"if({SUCCESSFUL_FETCH_SQL}, coalesce(array_size(envelope.records), 0L), null)"
                ),
                "records": col("envelope.records"),
            }
        )
        .drop("document", "envelope", "sent_total")
    )


def classify_fetches(fetches: DataFrame) -> DataFrame:
    """Classify each landed response independently, adding `outcome`, `total`, `record_count` and `message`.

    The outcome is `unanswered`, `http_error`, `bad_json`, `api_error`, `empty` or `ok`.
    """
    is_api_error = col("outcome") == "api_error"
    raw_message = parse_object(mark_json(col("body")), "message string")["message"]
    error_message = when(
        json_type(col("message")) == "string", json_value("message")
    ).otherwise(UNKNOWN_ERROR)
    return (
        _parse_fetches(repartition_if_small(fetches), _NO_FIELDS_TYPE)
        .withColumn("message", when(is_api_error, raw_message))
        .withColumn("message", when(is_api_error, error_message))
        .drop("body", "records")
    )


def good_fetches(fetches: DataFrame, record_type: str = KNOWN_FIELDS_TYPE) -> DataFrame:
    """Return the successful fetches with their `records`. Elements that are not JSON objects become null."""
    successful = _parse_fetches(
        repartition_if_small(fetches, *PAGE_KEY), record_type
    ).filter(SUCCESSFUL_FETCH_SQL)
    return successful.select(
        *PAGE_KEY, "fetch_id", "limit_used", "total", "record_count", "records"
    )


def get_successful_pages(
    fetches: DataFrame, record_type: str = KNOWN_FIELDS_TYPE
) -> DataFrame:
    """Return the first successful fetch for each feed and offset."""
    return first_per_key(good_fetches(fetches, record_type), PAGE_KEY, "fetch_id")


def explode_pages(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode pages into one row per `record`, with its position in the feed as `src_offset`.

    With `keep_empty`, an empty page produces one row with a null `src_offset`.
    """
    explode_fn = posexplode_outer if keep_empty else posexplode
    exploded = pages.select("*", explode_fn("records").alias("position", "record"))
    return exploded.withColumn("src_offset", expr("offset_start + position")).drop(
        "records", "position"
    )


def extract_raw_fields(records: DataFrame, zero_is_missing: bool = False) -> DataFrame:
    """Extract the eleven source fields of each `record` as string columns.

    With `zero_is_missing`, a price sent as the JSON number 0 becomes null, while the string "0" is preserved.
    """

    def extract_field(source_field: str) -> Column:
        field_path = f"record.{source_field}"
        if zero_is_missing and source_field.lower() in PRICE_COLUMNS:
            return when(~is_number_zero(field_path), json_value(field_path))
        return json_value(field_path)

    return records.withColumns(
        {name.lower(): extract_field(name) for name in SOURCE_FIELDS}
    )


def parse_records_strict(records: DataFrame) -> DataFrame:
    """Parse each record and list its strict validation errors in `problems`, such as `grade:absent`.

    Every field must be present and valid, and price key fields must not be null.
    """

    def build_error_sql(source_field: str) -> str:
        field = source_field.lower()
        null_error = f"'{field}:null'" if field in PRICE_KEY else "null"
        return f"""case when {field} is not null then null
            when raw.{field} is not null then '{field}:invalid'
            when record.{source_field} is null then '{field}:absent'
            else {null_error} end"""

    return (
        cast_fields(extract_raw_fields(records))
        .withColumn(
            "problems",
            expr(f"concat_ws(',', {', '.join(map(build_error_sql, SOURCE_FIELDS))})"),
        )
        .withColumn("problems", expr("if(problems = '', null, problems)"))
        .drop("record", "raw")
    )


def with_validation_flags(records: DataFrame) -> DataFrame:
    """Add the `survives` and `fails_page` flags to strictly parsed records.

    The first record per page and price key survives deduplication. An invalid key always fails the page. Other
    field errors fail it only on surviving records, since a duplicate's non-key fields are never used. A page is
    one response body, which bounds the window size, and its rows are still co-located after `get_successful_pages`.
    """
    key_window = Window.partitionBy("fetch_id", *PAGE_KEY, *PRICE_KEY).orderBy(
        "src_offset"
    )
    has_null_key = " or ".join(f"{field} is null" for field in PRICE_KEY)
    fails_page = expr(f"{has_null_key} or (survives and problems is not null)")
    return records.withColumn(
        "survives", row_number().over(key_window) == 1
    ).withColumn("fails_page", fails_page)


def parse_records_lenient(records: DataFrame) -> DataFrame:
    """Parse each record with lenient validation, adding `bad_fields` and `is_valid`."""
    return validate_records(
        extract_raw_fields(records, zero_is_missing=True), lenient=True
    ).drop("record", "raw")


def with_original_json(bad_records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the position, `bad_fields` and original JSON (`raw_record`) of records that failed lenient validation.

    Only the affected pages are parsed again, so valid records never need to carry their raw JSON.
    """
    keys = [*PAGE_KEY, "fetch_id"]
    errors = materialize(
        bad_records.groupBy(*keys).agg(
            expr("collect_list(struct(src_offset, bad_fields)) as bad")
        )
    )
    pages = _parse_fetches(fetches.join(errors, keys), _RAW_TEXT_TYPE)
    explode_sql = """inline(transform(bad, fault -> struct(
        fault.src_offset, fault.bad_fields, records[int(fault.src_offset - offset_start)] as element)))"""
    return (
        pages.selectExpr(*PAGE_KEY, explode_sql)
        .withColumn("raw_record", json_source("element"))
        .drop("element")
    )
