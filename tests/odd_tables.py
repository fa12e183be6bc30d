"""Small synthetic datasets for all input tables, designed to exercise edge cases.

The data includes heavily repeated keys, names that differ only by case or whitespace, and overlapping
pages. It is skewed towards one feed and one commodity.
"""

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from pricelake import schema
from tests.builders import (
    FIXED_TIMESTAMP,
    make_arrow_table,
    make_fetch_rows,
    money,
    page,
    make_response,
)
from tests.compare import INPUT_TABLES

FIRST_DAY = date(2024, 11, 20)
MARKETS = [
    *(
        ("North", "Hill", name)
        for name in ("Central", "central", "Central ", "Centrál", 'O\'Neil, "East"', "")
    ),
    ("North", "Vale", "Central"),
    ("South", "Hill", "Central"),
    ("South", "Hill", "\U0001d11e" * 100),
    ("South", "Hill", "Ａ"),
]
PRODUCTS = [
    (17, "Red"),
    (17, "red"),
    (17, "Local"),
    (-3, "Local"),
    (99, "Local"),
    (2**31 - 1, "Red"),
]
COMMODITY_NAMES_BY_CODE = {
    17: ["Onion", "Onion Big", None],
    -3: ["Onion", "Leek"],
    99: [None],
    2**31 - 1: ["Leek", None],
}
EDGE_CASE_VALUES = {
    "Arrival_Date": ["31/02/2025", "05/03/25", "2025-03-05", "", "1/1/0000", None],
    "Commodity_Code": ["17.0", "2147483648", "x", "", "1_0", None],
    "Modal_Price": ["NR", "1,200", "NaN", "inf", "", " ", "9999999999.995"],
    "Min_Price": ["", "1e10"],
    "Market": ["x" * 101, None],
    "Grade": ["x" * 101],
    "State": [None],
}


def write_empty_tables(folder: Path) -> str:
    return _write(folder, dict.fromkeys(INPUT_TABLES, []))


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    bronze_rows = _generate_bronze_rows(rng)
    return _write(
        folder,
        {
            schema.FEED_PAGES: _generate_feed_pages(rng),
            schema.FEED_RECORDS: _generate_raw_records(rng),
            schema.BRONZE: bronze_rows,
            schema.BRONZE_LENIENT: _generate_lenient_rows(rng, bronze_rows),
            schema.AUDIT: _generate_audit_rows(rng),
            schema.CURSOR: [
                {
                    "feed_name": "b",
                    "ingest_mode": "strict",
                    "last_offset": 2**33,
                    "total_records": 5,
                },
                {"feed_name": "b", "ingest_mode": "lenient", "last_offset": 2**33},
                {
                    "feed_name": "gone",
                    "ingest_mode": "strict",
                    "last_offset": 7,
                    "total_records": 9,
                },
                {"feed_name": "old", "ingest_mode": "lenient", "last_offset": 3},
            ],
            schema.SILVER_RUNS: [
                {
                    "run_id": 2**35,
                    "run_started_at": FIXED_TIMESTAMP,
                    "status": "RUNNING",
                }
            ],
            **_generate_star_tables(rng, bronze_rows),
        },
    )


def _write(folder: Path, tables: dict) -> str:
    for spec, rows in tables.items():
        pq.write_table(make_arrow_table(spec, rows), folder / f"{spec.name}.parquet")
    return str(folder)


def _generate_record(rng: random.Random, error_rate: float) -> dict:
    (state, district, market), (code, variety) = rng.choice(
        MARKETS[:4] + MARKETS[-2:]
    ), rng.choice(PRODUCTS)
    day = FIRST_DAY + timedelta(rng.choice([0, 41, 75, 76, 130]))
    prices = [
        None,
        "0",
        "-5",
        " 12e2 ",
        "1200",
        "10.005",
        ".5",
        "7.",
        "+1500",
        "9999999999.99",
    ]
    values = [
        *(
            state,
            district,
            market,
            rng.choice(COMMODITY_NAMES_BY_CODE[code]),
            variety,
            rng.choice(["A", "B", "", None]),
        ),
        rng.choice([f"{day:%d/%m/%Y}", f"\t{day.day}/{day.month}/{day.year}\r\n"]),
        *rng.choices(prices, k=3),
        rng.choice([str(code), f" {code:+05d} "]),
    ]
    record = dict(zip(schema.SOURCE_FIELDS, values))
    if rng.random() < error_rate:
        field = rng.choice(list(EDGE_CASE_VALUES))
        record[field] = rng.choice(EDGE_CASE_VALUES[field])
    return record


def _generate_page_element(rng: random.Random, error_rate: float):
    record = _generate_record(rng, error_rate)
    if rng.random() < error_rate:
        del record[rng.choice(schema.SOURCE_FIELDS)]
    if rng.random() < 0.3:
        record |= {
            "Max_Price": rng.choice([0, 0.0, 12.5, 300]),
            "Grade": rng.choice([1, True, [1, "2"], "{1}"]),
        }
    if rng.random() < 0.2:
        record |= {
            "grade": "true",
            "Origin": {"Market": 1},
            "Remark": 'wet {see "note": 1}, \\',
        }
    if rng.random() < error_rate / 2:
        return rng.choice([None, 5, [record], json.dumps(record), {}])
    return dict(rng.sample(list(record.items()), len(record)))


def _generate_feed_pages(rng: random.Random) -> list[dict]:
    invalid_responses = [
        (None, None),
        (429, "slow down"),
        (500, '{"status":"ok","records":[1]}'),
        (200, None),
        (200, '{"status":"ok","records":[{"State"'),
        (200, '{"status":"ok"} trailing'),
        (200, '[{"status":"ok"}]'),
        (200, '{"status":"OK","message":7}'),
        (302, '{"message":"{rebuilding}","status":"error"}'),
    ]
    responses = []
    for feed, offset, page_count in (
        ("main", 0, 14),
        ("B", 0, 5),
        ("b", 2**33, 6),
        ("late", 40, 3),
    ):
        for page_index in range(page_count):
            error_rate = 0.25 if page_index >= page_count - 3 and feed != "B" else 0
            records = [
                _generate_page_element(rng, error_rate)
                for _ in range(rng.randint(2, 30))
            ]
            total = rng.choice(
                [
                    {},
                    {"total": "many"},
                    {"total": offset + 900},
                    {"total": str(offset + 200)},
                ]
            )
            responses += [make_response(None, offset, feed, None)] * rng.choice(
                [0, 0, 0, 1, 4]
            )
            responses.append(page(offset, records, feed, **total))
            responses += [
                make_response(body, offset, feed, status)
                for status, body in rng.sample(invalid_responses, 1)
            ]
            if rng.random() < 0.4:
                responses.append(
                    page(
                        offset + rng.choice([0, 1]),
                        [_generate_page_element(rng, 0.1)] * 3,
                        feed,
                    )
                )
            offset += len(records)
        responses.append(page(offset, rng.choice([[], None, {"a": 1}]), feed))
    rows = make_fetch_rows(responses[60:] + responses[:60], first_id=2**32)
    return [
        row
        | {"fetched_at": FIXED_TIMESTAMP + timedelta(minutes=rng.randint(-300, 300))}
        for row in rows
    ]


def _generate_raw_records(rng: random.Random) -> list[dict]:
    rows = []
    for position in range(600):
        fields = {
            name.lower(): value
            for name, value in _generate_record(
                rng, 1 if position >= 575 else 0.1
            ).items()
        }
        received_at = FIXED_TIMESTAMP + timedelta(
            hours=position // 25 * 7 % 24 * 11, minutes=rng.choice([0, 0, 5000])
        )
        pagination = {
            "src_offset": 2**32 + position,
            "offset_start": 2**32 + position // 25 * 25,
            "limit_used": 25,
        }
        rows += [{**pagination, "received_at": received_at, **fields}] * rng.choice(
            [1, 1, 1, 2]
        )
    rows += [rows[3]] * 300
    return rng.sample(rows, len(rows))


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    trend = [0.0]
    for _ in range(130):
        trend.append(trend[-1] + rng.gauss(0, 0.04))
    rows = []
    for state, district, market in MARKETS:
        for code, variety in PRODUCTS:
            days = rng.choice(
                [range(72), range(72), range(72), [5], [0, 1, 129]]
                if code != 99
                else [[0, 129]]
            )
            noise, tick_size = rng.choice(
                [(0.03, 0.01), (0.03, 0.01), (0.1, 50), (0, 0.01), (0, 1000)]
            )
            for day in (day for day in days if rng.random() < 0.9):
                price = tick_size * round(
                    1000 * math.exp(trend[day] + rng.gauss(0, noise)) / tick_size
                )
                price = (
                    rng.choice([None, 0, -price, 10 * price, 9999999999.99])
                    if rng.random() < noise
                    else price
                )
                values = [
                    *(
                        state,
                        district,
                        market,
                        rng.choice(COMMODITY_NAMES_BY_CODE[code]),
                        variety,
                        rng.choice(["A", None]),
                    ),
                    FIRST_DAY + timedelta(day),
                    *map(
                        money,
                        (
                            rng.choice([None, 0, 700, 800]),
                            rng.choice([None, 700, 1500]),
                            price,
                        ),
                    ),
                    *(code, rng.choice([3, 4, 9, 2**34, 2**34 + 1])),
                ]
                rows.append(dict(zip(schema.BRONZE.columns, values)))
    return rows


def _generate_lenient_rows(rng: random.Random, bronze_rows: list[dict]) -> list[dict]:
    overrides = [
        {},
        {},
        {"commodity_code": None},
        {"min_price": money(0)},
        {"market": "Elsewhere"},
    ]
    rows = (
        row | rng.choice(overrides)
        for row in rng.sample(bronze_rows, 400)
        if row["commodity"]
    )
    rows_by_key = {tuple(row[name] for name in schema.NAME_KEY): row for row in rows}
    return [
        row | {"ingested_at": FIXED_TIMESTAMP, "source_api": "older"}
        for row in rows_by_key.values()
    ]


def _generate_audit_rows(rng: random.Random) -> list[dict]:
    rows = []
    for batch_id in [*range(4, 60), 2**34]:
        raw_count = rng.choice([-1, 0, 3, 10, 10, 25])
        page_key = {
            "feed_name": rng.choice(["main", "b", "retired"]),
            "offset_start": 5 * rng.randrange(30),
        }
        counts = {
            "raw_records": raw_count,
            "duplicate_records": 0,
            "ingested_records": rng.choice([raw_count, raw_count, 0]),
        }
        batch = {
            "batch_id": batch_id,
            "source_api": "api",
            "limit_used": 25,
            "ingested_at": FIXED_TIMESTAMP,
        }
        rows.append(batch | page_key | counts)
    return rows


def _generate_star_tables(rng: random.Random, bronze_rows: list[dict]) -> dict:
    markets = {market: 2**33 + n for n, market in enumerate(MARKETS[1:-1])}
    commodities = {17: 5, -3: 9, 1234: 2}
    varieties = {(5, "Red"): 1, (5, "Local"): 4, (9, "Local"): 6, (77, "Orphan"): 8}
    days = [FIRST_DAY + timedelta(day) for day in range(50) if day != 9]
    facts = []
    for row in bronze_rows:
        commodity_sk = commodities.get(row["commodity_code"])
        variety_sk = varieties.get(
            (commodity_sk, row["variety"]), 6 if row["variety"] == "red" else None
        )
        market_sk = markets.get(tuple(row[name] for name in schema.MARKET_KEY))
        if (
            variety_sk
            and market_sk
            and row["arrival_date"] <= days[-1]
            and rng.random() < 0.8
        ):
            keys = (
                int(f"{row['arrival_date']:%Y%m%d}"),
                market_sk,
                commodity_sk,
                variety_sk,
            )
            fact = (
                row
                | dict(zip(schema.FACT_GRAIN, keys))
                | rng.choice([{}, {}, {"max_price": money(1)}])
            )
            source_batch_id = row["batch_id"] + rng.choice([0, 0, -1, 1])
            facts.append(
                fact
                | {
                    "arrival_id": 2**32 + 3 * len(facts),
                    "source_batch_id": source_batch_id,
                    "loaded_at": FIXED_TIMESTAMP,
                }
            )

    def to_dicts(spec: schema.TableSpec, rows) -> list[dict]:
        return [dict(zip(spec.columns, row)) for row in rows]

    def make_date_row(day: date) -> tuple:
        month_fields = (day.month, f"{day:%B}", (day.month + 2) // 3, day.year)
        week_fields = (
            day.isoweekday(),
            f"{day:%A}",
            day.isoweekday() > 5,
            day.isocalendar().week,
        )
        return int(f"{day:%Y%m%d}"), day, day.day, *month_fields, *week_fields

    return {
        schema.FACT: facts,
        schema.DIM_MARKET: to_dicts(
            schema.DIM_MARKET, ((sk, *market[::-1]) for market, sk in markets.items())
        ),
        schema.DIM_COMMODITY: to_dicts(
            schema.DIM_COMMODITY,
            ((sk, "Onion", code) for code, sk in commodities.items()),
        ),
        schema.DIM_VARIETY: to_dicts(
            schema.DIM_VARIETY,
            ((sk, name, parent_sk) for (parent_sk, name), sk in varieties.items()),
        ),
        schema.DIM_DATE: to_dicts(schema.DIM_DATE, map(make_date_row, days)),
    }
