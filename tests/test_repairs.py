"""Test repairs of quarantined records. The malformed values are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from pricelake.analytics.series import detect_unit_errors
from pricelake.functions.repairs import repair_code, repair_date, repair_price
from pricelake.quality.constraints import check_foreign_keys
from pricelake.schema import BRONZE
from tests.builders import bronze, collect_sorted, make_series_rows, table

EXPECTED_REPAIRS = {
    repair_price: {
        "1,200": "1200",
        " 1,20,000.50": "120000.50",
        "NR": None,
        " n/a ": None,
        "": None,
    },
    repair_date: {"2025-03-05": "05/03/2025"},
    repair_code: {"17.0": "17", "017.00": "017"},
}
UNCHANGED_INPUTS = {
    repair_price: ["1,20", "0,125", "1200", "inf", None],
    repair_date: ["05/03/25", "5/3/2025", "25-03-05", None],
    repair_code: ["17.5", "17", "x", None],
}


@pytest.mark.parametrize("repair", EXPECTED_REPAIRS)
def test_only_unambiguous_values_are_repaired(spark, repair):
    expected = EXPECTED_REPAIRS[repair] | {
        text: text for text in UNCHANGED_INPUTS[repair]
    }
    df = table(spark, "text string", [(text,) for text in expected])
    assert (
        dict(collect_sorted(df.withColumn("repaired", repair(col("text"))))) == expected
    )


def test_unit_error_detection_flags_decimal_shifts_but_not_other_spikes(spark):
    prices = [1000, 1010, 10.2, 990, 1000, 9800, 1005, 3000, 995, 1000, 1010]
    unit_errors_df = detect_unit_errors(bronze(spark, make_series_rows(prices)))
    assert collect_sorted(unit_errors_df, "digits_off", "corrected_price") == [
        (-2, 1020),
        (1, 980),
    ]
