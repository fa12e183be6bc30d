import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pricelake.functions.dates import calendar_attributes
from pricelake.functions.values import parse_code, parse_date, parse_name, parse_price
from tests.builders import table

VALID_CASES = {
    parse_date: {
        "05/03/2024": date(2024, 3, 5),
        " \t5/3/2024\r\n": date(2024, 3, 5),
        "29/02/2024": date(2024, 2, 29),
        "1/1/0001": date(1, 1, 1),
        "10/10/1582": date(1582, 10, 10),
    },
    parse_code: {
        "23": 23,
        " 023\n": 23,
        "+7": 7,
        "-2147483648": -(2**31),
        "0" * 40 + "5": 5,
    },
    parse_price: {
        "0": 0,
        " 7 ": 7,
        "12e2": 1200,
        ".5": Decimal("0.50"),
        "5.": 5,
        "10.005": Decimal("10.01"),
        "-10.005": Decimal("-10.01"),
        "0.004" + "9" * 60: 0,
        "5e-3": Decimal("0.01"),
        "9999999999.99": Decimal("9999999999.99"),
        "1e-99999999": 0,
        "0e99": 0,
    },
    parse_name: {"": "", " Red ": " Red ", "\U0001d11e" * 100: "\U0001d11e" * 100},
}
INVALID_INPUTS = {
    parse_date: [
        "31/02/2024",
        "29/02/1500",
        "05/03/24",
        "2024-03-05",
        "05/03/2024 x",
        "",
        "1/1/0000",
        "005/3/2024",
    ],
    parse_code: ["23.0", "x", "", "2147483648", "1_0", "١٢", "\x0c1", "1 2"],
    parse_price: [
        "NR",
        "1,200",
        " ",
        "",
        "NaN",
        "inf",
        "9999999999.995",
        "1e10",
        "1e2147483647",
        "1d",
        ".",
        "١",
    ],
    parse_name: ["x" * 101, "x" * 100 + " "],
}


def apply_parser(spark, parser, texts) -> list:
    df = table(spark, "text string", [(text,) for text in texts])
    return df.select(parser(col("text"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("parser", VALID_CASES)
def test_valid_inputs_parse_to_typed_values(spark, parser):
    assert apply_parser(spark, parser, VALID_CASES[parser]) == list(
        VALID_CASES[parser].values()
    )


@pytest.mark.parametrize("parser", INVALID_INPUTS)
def test_invalid_and_null_inputs_parse_to_null(spark, parser):
    assert set(apply_parser(spark, parser, [*INVALID_INPUTS[parser], None])) == {None}


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(r"[+-]?[0-9]{0,11}\.?[0-9]{0,4}(e-?[0-9])?", fullmatch=True),
        min_size=30,
        max_size=60,
    )
)
def test_parsed_prices_match_exact_decimal_arithmetic(spark, texts):
    def parse_expected_price(text):
        if re.match(r"[+-]?\.?[0-9]", text):
            price = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
            return price if abs(price) < 10**10 else None

    assert apply_parser(spark, parse_price, texts) == list(
        map(parse_expected_price, texts)
    )


def test_calendar_uses_iso_weeks_but_calendar_years(spark):
    row = (
        table(spark, "day date", [(date(2024, 12, 30),)])
        .withColumns(calendar_attributes("day"))
        .first()
    )
    assert row[1:] == (20241230, 30, 12, "December", 4, 2024, 1, "Monday", False, 1)
