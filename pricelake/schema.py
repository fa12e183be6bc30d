"""Column groups, keys and declared schemas for the core price tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

from pricelake.partitioning import ByDay, ByValue

# Record field names as returned by the API. Column names are the lowercase equivalents.
SOURCE_FIELDS = (
    "State",
    "District",
    "Market",
    "Commodity",
    "Variety",
    "Grade",
    "Arrival_Date",
    "Min_Price",
    "Max_Price",
    "Modal_Price",
    "Commodity_Code",
)
FIELDS = tuple(name.lower() for name in SOURCE_FIELDS)

MARKET_KEY = ("state", "district", "market")
SERIES = (*MARKET_KEY, "commodity_code", "variety")
PRICE_KEY = (*SERIES, "arrival_date")
NAME_KEY = (*MARKET_KEY, "commodity", "variety", "arrival_date")
NAME_COLUMNS = (*MARKET_KEY, "commodity", "variety", "grade")
LABEL_COLUMNS = ("commodity", "grade")
PRICE_COLUMNS = ("min_price", "max_price", "modal_price")
RECORD_COLUMNS = (*PRICE_KEY, *LABEL_COLUMNS, *PRICE_COLUMNS)
PAGE_KEY = ("feed_name", "offset_start")
FACT_GRAIN = ("date_id", "market_sk", "commodity_sk", "variety_sk")

MAX_NAME_LENGTH = 100
PRICE_TYPE = "decimal(12,2)"
SOURCE_LABEL = "price-feed"

PRICES_DDL = ", ".join(f"{name} {PRICE_TYPE}" for name in PRICE_COLUMNS)
RAW_FIELDS_DDL = ", ".join(f"{name} string" for name in FIELDS)
SERIES_DDL = """state string not null, district string not null, market string not null,
    commodity_code bigint not null, variety string not null"""
PRICE_KEY_DDL = f"{SERIES_DDL}, arrival_date date not null"
ARRIVAL_DAY = ByDay("arrival_date")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema (as DDL) and key columns.

    `partition_by` depends on key columns only, so a key never moves to another partition.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    partition_by: ByDay | ByValue | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


FEED_PAGES = TableSpec(
    "feed_pages",
    """fetch_id bigint not null, feed_name string not null, offset_start bigint not null,
    limit_used bigint not null, fetched_at timestamp not null, http_status int, fetch_error string,
    body string""",
    key=("fetch_id",),
)

FEED_RECORDS = TableSpec(
    "feed_records",
    f"""src_offset bigint not null, offset_start bigint not null, limit_used bigint not null,
    received_at timestamp not null, {RAW_FIELDS_DDL}""",
    key=("src_offset",),
)

BRONZE = TableSpec(
    "bronze_prices",
    f"""state string not null, district string not null, market string not null, commodity string,
    variety string not null, grade string, arrival_date date not null, {PRICES_DDL},
    commodity_code bigint not null, batch_id bigint not null""",
    key=PRICE_KEY,
    partition_by=ARRIVAL_DAY,
)

BRONZE_LENIENT = TableSpec(
    "bronze_prices_lenient",
    f"""state string not null, district string not null, market string not null, commodity string not null,
    variety string not null, grade string, arrival_date date not null, {PRICES_DDL}, commodity_code bigint,
    ingested_at timestamp not null, source_api string not null""",
    key=NAME_KEY,
    partition_by=ARRIVAL_DAY,
)

AUDIT = TableSpec(
    "ingest_audit",
    """batch_id bigint not null, feed_name string not null, source_api string not null,
    offset_start bigint not null, limit_used bigint not null, raw_records bigint not null,
    duplicate_records bigint not null, ingested_records bigint not null, ingested_at timestamp not null""",
    key=("batch_id",),
)

CURSOR = TableSpec(
    "ingest_cursor",
    """feed_name string not null, ingest_mode string not null, last_offset bigint not null,
    total_records bigint, last_run_at timestamp""",
    key=("feed_name", "ingest_mode"),
    partition_by=ByValue("ingest_mode"),
)

DIM_COMMODITY = TableSpec(
    "dim_commodity",
    "commodity_sk bigint not null, commodity_name string not null, commodity_code bigint not null",
    key=("commodity_code",),
)

DIM_MARKET = TableSpec(
    "dim_market",
    "market_sk bigint not null, market_name string not null, district string not null, state string not null",
    key=("state", "district", "market_name"),
)

DIM_VARIETY = TableSpec(
    "dim_variety",
    "variety_sk bigint not null, variety_name string not null, commodity_sk bigint not null",
    key=("commodity_sk", "variety_name"),
)

DIM_DATE = TableSpec(
    "dim_date",
    """date_id bigint not null, full_date date not null, day_num smallint not null,
    month_num smallint not null, month_name string not null, quarter_num smallint not null,
    year_num smallint not null, day_of_week smallint not null, day_name string not null,
    is_weekend boolean not null, week_of_year smallint not null""",
    key=("full_date",),
)

FACT = TableSpec(
    "fact_prices",
    f"""arrival_id bigint not null, date_id bigint not null, market_sk bigint not null,
    commodity_sk bigint not null, variety_sk bigint not null, {PRICES_DDL},
    source_batch_id bigint not null, loaded_at timestamp not null""",
    key=FACT_GRAIN,
    partition_by=ByDay("date_id", numeric=True),
)

SILVER_RUNS = TableSpec(
    "silver_runs",
    """run_id bigint not null, run_started_at timestamp not null, run_finished_at timestamp,
    status string not null, rows_dim_commodity bigint, rows_dim_market bigint, rows_dim_variety bigint,
    rows_dim_date bigint, rows_fact_prices bigint, error_message string""",
    key=("run_id",),
)

DIMENSIONS = (DIM_COMMODITY, DIM_MARKET, DIM_VARIETY, DIM_DATE)
STORED_TABLES = (BRONZE, BRONZE_LENIENT, AUDIT, CURSOR, *DIMENSIONS, FACT, SILVER_RUNS)
