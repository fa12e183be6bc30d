"""Test API response parsing. The malformed response bodies are synthetic."""

import json
import random
from functools import partial

from pricelake.operators import pages
from pricelake.quality.profiles import profile_schema_drift
from tests.builders import fetches, page, record, make_response, collect_sorted

ENVELOPES = {
    '{"records":[1,null],"total":"12","status":"ok"}': ("ok", 12, 2, None),
    ' {"status":"no","status":"ok","total":1.5,"records":[{}]}\n': ("ok", 0, 1, None),
    '{"status":"ok","total":3,"records":{"a":[1]}}': ("empty", 3, 0, None),
    '{"status":"ok","records":"[1]"}': ("empty", 0, 0, None),
    '{"status":"ok","records":[1],"records":5}': ("empty", 0, 0, None),
    '{"status":"ok","records":5,"records":[1]}': ("ok", 0, 1, None),
    '{"status":"OK","message":"5"}': ("api_error", None, None, "5"),
    '{"status":"no","message":"true"}': ("api_error", None, None, "true"),
    '{"Status":"ok","message":5}': ("api_error", None, None, "Unknown error"),
    "{}": ("api_error", None, None, "Unknown error"),
}
MALFORMED_BODIES = [
    None,
    "",
    "null",
    '[{"status":"ok"}]',
    '{"status":"ok"} x',
    '{"status":"ok"},{"status":"ok"}',
    '{"status":"ok"}]}',
    "{'status':'ok'}",
    '{"status":"ok","records":[{"a":1}',
    '{"status":"ok","records":[01]}',
    '{"status":"ok","records":[{1:2}]}',
    '{"status":"ok","records":[tru,1]}',
    '{"status":"ok","note":"raw\ttab"}',
]


def make_raw_page_df(spark, *records_json: str):
    return fetches(
        spark,
        make_response('{"status": "ok", "records": [' + ",".join(records_json) + "]}"),
    )


def parse_page_elements(spark, *records_json: str):
    return pages.explode_pages(
        pages.get_successful_pages(make_raw_page_df(spark, *records_json))
    )


def test_responses_are_classified(spark):
    expected = {
        **ENVELOPES,
        **dict.fromkeys(MALFORMED_BODIES, ("bad_json", None, None, None)),
    }
    fetches_df = fetches(
        spark, *(make_response(body, offset) for offset, body in enumerate(expected))
    )
    classified = collect_sorted(
        pages.classify_fetches(fetches_df),
        "offset_start",
        "outcome",
        "total",
        "record_count",
        "message",
    )
    assert dict(zip(expected, (row[1:] for row in classified))) == expected
    successful = [
        (offset, total, count)
        for offset, outcome, total, count, _ in classified
        if outcome in ("ok", "empty")
    ]
    assert (
        collect_sorted(
            pages.get_successful_pages(fetches_df),
            "offset_start",
            "total",
            "record_count",
        )
        == successful
    )


def test_page_uses_first_successful_fetch(spark):
    rate_limited = make_response('{"status":"ok","records":[1]}', http_status=429)
    fetches_df = fetches(
        spark,
        make_response(None, http_status=None),
        rate_limited,
        page(0, []),
        page(0, [record()]),
    )
    assert collect_sorted(
        pages.get_successful_pages(fetches_df), "fetch_id", "record_count"
    ) == [(3, 0)]


def test_raw_values_preserve_exact_text(spark):
    json_values = [
        "1.50",
        "12e2",
        "-0",
        "12345678901234567890.1",
        "true",
        '[1.0,"[x]"]',
        '{"a":-1}',
    ]
    json_values += ['"[1]"', '"a\\"\\u00e9: 1,"']
    elements_df = parse_page_elements(
        spark,
        *(f'{{"Grade" : {value} }}' for value in json_values),
        '{"Grade":"\\ufdd07"}',
    )
    grades = [
        grade
        for _, grade in collect_sorted(
            pages.extract_raw_fields(elements_df), "src_offset", "grade"
        )
    ]
    assert grades == [*json_values[:7], "[1]", 'a"é: 1,', chr(0xFDD0) + "7"]


def test_extraction_matches_exact_top_level_keys_and_keeps_last_duplicate(spark):
    elements_df = parse_page_elements(
        spark,
        '{"grade":"x","Origin":{"Grade":"x"}}',
        '{"Grade":"a","Grade":"b"}',
        '{"Grade":"a","Grade":null}',
        json.dumps('{"Grade":"in a string"}'),
        '[{"Grade":"in an array"}]',
    )
    assert collect_sorted(
        pages.extract_raw_fields(elements_df), "src_offset", "grade"
    ) == list(enumerate([None, "b", None, None, None]))


def test_long_value_is_not_truncated(spark):
    text = 'a "quoted" 1, ' * 100_000
    elements_df = parse_page_elements(
        spark, json.dumps({"Grade": text, "Min_Price": 1})
    )
    assert collect_sorted(
        pages.extract_raw_fields(elements_df), "grade", "min_price"
    ) == [(text, "1")]


def test_strict_parsing_lists_errors_in_field_order(spark):
    invalid_record = {
        name: value
        for name, value in record(State=None, Modal_Price="").items()
        if name != "Grade"
    }
    elements_df = parse_page_elements(
        spark, json.dumps(record(Grade=None, Min_Price=-1)), json.dumps(invalid_record)
    )
    assert collect_sorted(pages.parse_records_strict(elements_df), "problems") == [
        (None,),
        ("state:null,grade:absent,modal_price:invalid",),
    ]


def test_lenient_parsing_distinguishes_numeric_zero_from_string_zero(spark):
    elements_df = parse_page_elements(
        spark, json.dumps(record(Min_Price=0.0, Max_Price="0", Modal_Price=""))
    )
    assert collect_sorted(
        pages.parse_records_lenient(elements_df),
        "min_price",
        "max_price",
        "modal_price",
        "is_valid",
    ) == [(None, 0, None, True)]


def test_invalid_records_preserve_original_json(spark):
    invalid_record = record(
        Modal_Price="NR",
        Min_Price=1.5,
        Grade=None,
        Lots=[1, "2", "true", None],
        Note='{"a": "[',
    )
    payloads = [invalid_record, None, 5, "5", "{}", "null", [], True]
    fetches_df = make_raw_page_df(spark, *map(json.dumps, payloads))
    invalid_df = pages.parse_records_lenient(
        pages.explode_pages(pages.get_successful_pages(fetches_df))
    ).filter("not is_valid")
    actual = collect_sorted(
        pages.with_original_json(invalid_df, fetches_df), "src_offset", "raw_record"
    )
    assert [json.dumps(json.loads(text)) for _, text in actual] == list(
        map(json.dumps, payloads)
    )


def test_parsing_fuzzed_bodies_matches_stdlib_json(spark):
    rng = random.Random(3)
    tokens = [*':,[]{}"\\ 01a', "null", "true", "1.50", chr(0xFDD0)]

    def make_text():
        return "".join(rng.choices(tokens, k=rng.randint(0, 4)))

    def make_value():
        return rng.choice(
            [
                make_text(),
                make_text(),
                None,
                True,
                0,
                -7,
                2.5,
                [None, 1, make_text()],
                {make_text(): make_text(), "n": 0.5},
            ]
        )

    def make_body():
        records = [
            (
                {make_text(): make_value(), "Grade": make_value()}
                if rng.random() < 0.9
                else make_value()
            )
            for _ in range(2)
        ]
        format_options = {
            "indent": rng.choice([None, 1]),
            "separators": rng.choice([(",", ":"), (" , ", " : ")]),
        }
        body = json.dumps(
            {"status": "ok", "records": records},
            ensure_ascii=rng.random() < 0.5,
            **format_options,
        )
        mutation_index = rng.randrange(len(body))
        return (
            body
            if rng.random() < 0.7
            else body[:mutation_index]
            + rng.choice(tokens[:9])
            + body[mutation_index + 1 :]
        )

    def parse_expected_grades(body):
        try:
            envelope = json.loads(body)
        except ValueError:
            return []
        records = envelope.get("records", []) if envelope.get("status") == "ok" else []
        grades = [
            element.get("Grade") if isinstance(element, dict) else None
            for element in records
        ]
        to_compact_json = partial(json.dumps, separators=(",", ":"), ensure_ascii=False)
        return [
            grade if grade is None or isinstance(grade, str) else to_compact_json(grade)
            for grade in grades
        ]

    bodies = {10 * n: make_body() for n in range(3_000)}
    fetches_df = fetches(
        spark, *(make_response(body, offset) for offset, body in bodies.items())
    )
    actual = collect_sorted(
        pages.extract_raw_fields(
            pages.explode_pages(pages.get_successful_pages(fetches_df))
        ),
        "src_offset",
        "grade",
    )
    assert actual == [
        row
        for offset, body in bodies.items()
        for row in enumerate(parse_expected_grades(body), offset)
    ]


def test_schema_drift_counts_duplicate_field_once_using_last_type(spark):
    drift_df = profile_schema_drift(
        fetches(
            spark,
            make_response(
                '{"status":"ok","records":[{"Grade":1,"Grade":"1","{x}":"false"}]}'
            ),
        )
    )
    assert collect_sorted(
        drift_df.filter("json_type != 'absent'"),
        "field_name",
        "json_type",
        "expected",
        "record_count",
    ) == [
        ("Grade", "string", True, 1),
        ("{x}", "string", False, 1),
    ]
