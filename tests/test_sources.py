"""Tests for reading payloads, polls and documents, and for the CSV round trip."""

import math

import pytest

from hazecast.runtime import create_small_df
from hazecast.schema import DOCUMENT_SCHEMA, PAYLOAD_SCHEMA
from hazecast.sources.documents import describe_documents, parse_document_hours
from hazecast.sources.payloads import (
    join_feed_hours,
    find_rejected_payloads,
    unpack_payloads,
)
from tests.builders import (
    make_response_body,
    column,
    hour,
    make_payload,
    collect_records,
)

VALID_BODY = make_response_body([0, 1], pm10=[1, 2.5])

# Synthetic response bodies, deliberately corrupted for the test.
MALFORMED_SUFFIXES = [',"x":1', ',"complete":true} junk', ",{}", '],"x":[{}', "]}", "}"]
REJECTION_CASES = [
    *((VALID_BODY + suffix, 200, "bad_json") for suffix in MALFORMED_SUFFIXES),
    (VALID_BODY, None, "no_response"),
    (VALID_BODY, 429, "http_error"),
    (None, 200, "bad_json"),
    ("", 200, "bad_json"),
    ("<html>Back soon</html>", 200, "bad_json"),
    (VALID_BODY[:-1], 200, "bad_json"),
    (VALID_BODY[:-8], 200, "bad_json"),
    (VALID_BODY + " and more", 200, "bad_json"),
    (f"[{VALID_BODY}]", 200, "bad_json"),
    ("null", 200, "bad_json"),
    (VALID_BODY.replace('"', "'"), 200, "bad_json"),
    (VALID_BODY.replace("2.5", "NaN"), 200, "bad_json"),
    ("{}", 200, "no_hours"),
    ('{"hourly": 5}', 200, "no_hours"),
    ('{"hourly": {"time": []}}', 200, "no_hours"),
    ('{"hourly": {"time": "2024-01-01T00:00"}}', 200, "no_hours"),
    ('{"hourly": {"time": [null, "soon"]}}', 200, "no_hours"),
    (f" {VALID_BODY}\n", 200, None),
]


def test_every_payload_either_yields_hours_or_is_rejected(spark):
    rows = [
        make_payload(i, body, status=status)
        for i, (body, status, _) in enumerate(REJECTION_CASES)
    ]
    payloads_df = create_small_df(spark, rows * 2, PAYLOAD_SCHEMA)
    rejected = collect_records(
        find_rejected_payloads(payloads_df, payloads_df.limit(0)), "payload_id"
    )
    assert [row["reason"] for row in rejected] == [
        reason for _, _, reason in REJECTION_CASES[:-1]
    ]
    assert {
        row["payload_id"]
        for row in collect_records(unpack_payloads(payloads_df, ["pm10"]))
    } == {len(REJECTION_CASES) - 1}


def test_ragged_and_mistyped_arrays_preserve_valid_values(spark):
    body = make_response_body(
        [0, 1, 2], 19800, pm10=[1, "n/a", 3, 4], dust=[7], ozone=None, PM2_5=[9, 9, 9]
    )
    body = body.replace("T06:30", "T06:61")
    payloads_df = create_small_df(spark, [make_payload(1, body)], PAYLOAD_SCHEMA)
    rows = collect_records(
        unpack_payloads(payloads_df, ["pm10", "dust", "ozone", "pm2_5"]), "position"
    )
    assert [list(row.values()) for row in rows] == [
        [1, 0, "a", hour(0), 1, 7, None, None],
        [1, 2, "a", hour(2), 3, None, None, None],
    ]


def test_non_numeric_json_values_parse_as_null(spark):
    values = ["12", "Infinity", "NaN", True, [1], {"value": 1}, None, 12, 0.1, -1.5e-30]
    body = make_response_body(range(len(values)), pm10=values).replace(
        'seconds": 0', 'seconds": "3600"'
    )
    unpacked_df = unpack_payloads(
        create_small_df(spark, [make_payload(1, body)], PAYLOAD_SCHEMA), ["pm10"]
    )
    assert column(unpacked_df, "pm10") == [None] * 7 + values[7:]
    assert column(unpacked_df, "datetime")[0] == hour(0)
    document = {"body": '{"datetime": "2024-01-01T00:00", "dust": "12", "rain": 12}'}
    (row,) = collect_records(
        parse_document_hours(create_small_df(spark, [document], DOCUMENT_SCHEMA))
    )
    assert (row["dust"], row["rain"]) == (None, 12)


def test_feed_join_keeps_first_record_per_feed_and_drops_unmatched_hours(spark):
    weather = [
        make_payload(2, make_response_body([0, 1, 2], rain=[20, 21, 22])),
        make_payload(1, make_response_body([1, 1], rain=[None, 5])),
    ]
    air = [
        make_payload(1, make_response_body([1, 2, 3], dust=[1, 2, 3])),
        make_payload(2, make_response_body([0]), location="A"),
    ]
    joined_df = join_feed_hours(
        *(create_small_df(spark, feed, PAYLOAD_SCHEMA) for feed in (weather, air))
    )
    assert [
        (row["datetime"], row["rain"], row["dust"])
        for row in collect_records(joined_df, "datetime")
    ] == [
        (hour(1), None, 1),
        (hour(2), 22, 2),
    ]


@pytest.fixture
def documents(spark):
    # Synthetic documents; the last two are deliberately truncated.
    bodies = [
        (
            "a",
            '{"_id": "1", "datetime": "2024-01-01T03:00+01:00", "pm10": 4, "Note": null}',
        ),
        (
            "a",
            '{"_id": "2", "datetime": "2024-01-01T01:00:00", "dust": "n/a", "rain": 1.5}',
        ),
        ("a", '{"_id": "3", "datetime": null, "note": "x"}'),
        ("a", '{"_id": "4", "datetime": "2024-01-01T09:00", "unseen": 1, "pm10'),
        ("b", '{"_id": "5", "datetime": "2024-01-01T09:00"'),
    ]
    rows = [{"location": location, "body": body} for location, body in bodies]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA)


def test_documents_with_schema_drift_parse_into_one_table(documents):
    rows = collect_records(parse_document_hours(documents), "datetime")
    assert [
        (row["datetime"], row["pm10"], row["dust"], row["rain"]) for row in rows
    ] == [
        (hour(1), None, None, 1.5),
        (hour(2), 4, None, None),
    ]


def test_describe_counts_malformed_documents_but_not_their_fields(documents):
    assert [
        list(row.values())
        for row in collect_records(describe_documents(documents), "location")
    ] == [
        ["a", 4, 7, hour(1), hour(2)],
        ["b", 1, 0, None, None],
    ]
