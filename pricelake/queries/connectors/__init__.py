"""The API source and database sink, run offline against recorded responses and an embedded database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.merge import MergeRule
from pricelake.operators.records import get_valid_records
from pricelake.schema import (
    BRONZE,
    FEED_PAGES,
    FEED_RECORDS,
    LABEL_COLUMNS,
    PAGE_KEY,
    PRICE_KEY,
    PRICE_COLUMNS,
)
from pricelake.sources.lakehouse import Lakehouse, read_table
from pricelake.sources.scratch import ScratchFolder

DATABASE_URL_SETTING = "spark.pricelake.database.url"
API_ADDRESS = "https://prices.example/resource/"
