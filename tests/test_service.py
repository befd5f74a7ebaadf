"""Tests for order payloads, receipts and lookups. All API responses, including malformed ones, are synthetic."""

import json
import logging

import pytest

from tests.support.compare import (
    assert_rows_equal,
    measure_shuffle_bytes,
    to_normalized_tuples,
)
from tests.support.rows import create_input_df, utc
from tillhouse.operators import joins
from tillhouse.service import creation, lookup


def test_payload_preserves_null_fields_and_uses_minimal_json_escaping(spark):
    description = 'é🎁/"\\\n\x1f\x7f'
    requests_df = create_input_df(
        spark,
        "order_requests",
        [{"request_no": 1, "amount": "1,5", "description": description}],
    )
    [(_, payload)] = to_normalized_tuples(creation.order_payloads(requests_df))
    assert payload == (
        '{"intent":"CAPTURE","purchase_units":[{"amount":{"currency_code":null,"value":"1,5"},'
        '"description":"é🎁/\\"\\\\\\n\\u001F\x7f"}]}'
    )
    assert json.loads(payload)["purchase_units"][0]["description"] == description


def test_save_receipts_overwrites_output_and_counts_requests(spark, tmp_path):
    created = [(201, '{"id":"A"}'), (200, '{"id":null,"status":"CREATED"}')]
    failed = [(201, '{"id":"C'), (None, "{}"), (201, "[]")]
    requests = [
        {
            "request_no": request_no,
            "amount": "18.40",
            "currency": "EUR",
            "http_status": status,
            "reply": body,
        }
        for request_no, (status, body) in enumerate(created + failed)
    ]
    for _ in range(2):
        counts = creation.save_receipts(
            create_input_df(spark, "order_requests", requests), str(tmp_path)
        )
    assert counts == creation.CreationCounts(requested=5, created=2)
    expected = [
        (0, "A", None, "$18.40 EUR", "N/A"),
        (1, None, None, "$18.40 EUR", "CREATED"),
    ]
    assert_rows_equal(creation.read_receipts(spark, str(tmp_path)), expected)


def test_each_saved_order_is_fetched_or_has_failure_reason(spark, tmp_path):
    response_log = [
        (
            "plain",
            200,
            '{"purchase_units":[{"amount":{"value":12.50},"description":null},{"amount":3}]}',
        ),
        ("plain", 500, "<html>"),
        ("bare", 200, "{}"),
        ("spoiled", 200, "{}"),
        ("spoiled", 200, '{"id":'),
        ("refused", None, None),
        ("no units", 200, '{"purchase_units":[]}'),
        ("null units", 200, '{"purchase_units":null}'),
        ("null amount", 200, '{"purchase_units":[{"amount":null}]}'),
    ]
    rows = [
        {
            "response_no": response_no,
            "order_id": key,
            "fetched_at": utc(2024, 3, 1),
            "http_status": status,
            "body": body,
        }
        for response_no, (key, status, body) in enumerate(response_log)
    ]
    responses_df = create_input_df(spark, "api_responses", rows * 2)
    saved_df = create_input_df(
        spark,
        "saved_orders",
        [{"order_id": key} for key in [*(entry[0] for entry in response_log), None]],
    )

    result = lookup.store_lookup(saved_df, responses_df, str(tmp_path))
    assert (result.ids_listed, result.orders_fetched) == (10, 3)
    expected_orders = [
        ("plain", "12.50", None),
        ("plain", "12.50", None),
        ("bare", None, "N/A"),
    ]
    assert_rows_equal(
        result.orders.select("saved_id", "amount", "description"), expected_orders
    )
    expected_bad_units = [
        (key, "bad_units", 1) for key in ("no units", "null units", "null amount")
    ]
    expected_failures = [("spoiled", "bad_body", 2)] * 2 + [
        ("refused", "http_error", 1),
        (None, "no_response", 0),
    ]
    assert_rows_equal(
        lookup.lookup_misses(saved_df, responses_df),
        expected_bad_units + expected_failures,
    )


def successes(spark, responses):
    """Create a DataFrame of HTTP 200 responses from (order ID, body) pairs."""
    rows = [
        {
            "response_no": response_no,
            "order_id": key,
            "fetched_at": utc(2024, 3, 1),
            "http_status": 200,
            "body": body,
        }
        for response_no, (key, body) in enumerate(responses)
    ]
    return create_input_df(spark, "api_responses", rows)


@pytest.mark.parametrize("first_fetched", [3, 197])
def test_saved_orders_are_not_shuffled_when_fetched_ids_exceed_broadcast_threshold(
    spark, monkeypatch, first_fetched
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    saved_df = create_input_df(
        spark, "saved_orders", [{"order_id": str(n)} for n in range(200)]
    )
    marked_df = lookup.mark_fetched(
        saved_df, successes(spark, [(str(n), "{}") for n in range(first_fetched, 400)])
    )
    assert_rows_equal(
        marked_df.select("order_id", "is_fetched"),
        [(str(n), n >= first_fetched) for n in range(200)],
    )
    assert measure_shuffle_bytes(marked_df) == 0


@pytest.mark.parametrize(
    ("listed", "fetched"),
    [
        ([None, None, "", "A", "A", "B", "C", "spoiled"], ["", "A", "B", "C"]),
        ([None, None, "", "A", "A", "B", "B", "spoiled"], ["A"]),
        ([], ["A"]),
    ],
)
def test_mark_fetched_preserves_and_counts_null_empty_and_duplicate_ids(
    spark, as_if_large, caplog, listed, fetched
):
    responses = [
        (key, "{}") for key in [*fetched, *fetched, None, "unlisted", "spoiled"]
    ] + [("spoiled", '{"id":')]
    saved_df = create_input_df(
        spark, "saved_orders", [{"order_id": key, "status": "N/A"} for key in listed]
    )
    with caplog.at_level(logging.INFO, lookup.log.name):
        marked_df = lookup.mark_fetched(saved_df, successes(spark, responses))
    assert_rows_equal(
        marked_df, [(key, None, None, "N/A", key in fetched) for key in listed]
    )
    assert (
        f"fetched {sum(key in fetched for key in listed)} of {len(listed)} listed"
        in caplog.text
    )
