"""Tests for parsing response envelopes and flattening records. Malformed bodies are synthetic."""

import json

from tests.building import body, make_input_df, read_input_rows, page
from tillflow.operators import pages
from tillflow.plans.steps import flatten_records


def landed(spark, *bodies):
    rows = [page("payin", text, page_no=n) for n, text in enumerate(bodies, start=1)]
    return make_input_df(spark, "feed_pages", rows)


def parse_source_records(data_dir) -> dict:
    """Parse all records with Python's JSON parser, keyed by (page_id, record_no)."""
    records = {}
    for row in read_input_rows(data_dir, "feed_pages"):
        try:
            data = json.loads(row["body"])["data"]
        except (ValueError, KeyError, TypeError):
            continue
        if isinstance(data, list):
            records |= {
                (row["page_id"], n): record for n, record in enumerate(data, start=1)
            }
    return records


def test_body_must_be_exactly_one_json_object(spark):
    valid_body = body([{"created_on": None}])
    records_missing_key = [
        {"Created_On": 1},
        {"inner": {"created_on": 1}},
        '{"created_on": 1}',
    ]
    expected_by_body = {
        f" \n{valid_body}\n": "ok",
        '{"data": [], "data": [{"created_on": 1, "created_on": 2}]}': "ok",
        body(records_missing_key): "missing_column",
        '{"data": "[1]"}': "empty",
        valid_body + "]": "invalid_json",
        valid_body + valid_body: "invalid_json",
        f"{valid_body},{valid_body}": "invalid_json",
        f"[{valid_body}]": "invalid_json",
        valid_body[:-1]: "invalid_json",
        valid_body.replace('"', "'"): "invalid_json",
        '{"data": [NaN]}': "invalid_json",
        json.dumps(valid_body): "invalid_json",
        None: "http_error",
    }
    parsed_df = pages.parse_pages(landed(spark, *expected_by_body)).orderBy("page_no")
    actual = parsed_df.select(
        pages.classify_page(pages.any_record_has_key("created_on"))
    ).collect()
    assert [row[0] for row in actual] == list(expected_by_body.values())


def test_flatten_records_preserves_all_values(spark, odd_data, small_data):
    def get_leaf_values(value):
        if isinstance(value, dict):
            return [leaf for child in value.values() for leaf in get_leaf_values(child)]
        return [] if value is None else [value]

    for data_dir in (odd_data, small_data):
        source_records = parse_source_records(data_dir)
        rows = flatten_records(spark, data_dir).toArrow().to_pylist()
        assert len(rows) == len(source_records)
        for row in rows:
            record = source_records[row.pop("page_id"), row.pop("record_no")]
            record = record if isinstance(record, dict) else {}
            assert len(get_leaf_values(row)) - 1 == len(get_leaf_values(record))
            assert (row["status"], row["tags"]) == (
                record.get("status"),
                record.get("tags"),
            )
