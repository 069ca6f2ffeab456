"""Tests for strict JSON parsing. The malformed documents are synthetic test data."""

import json

import pytest

from lakerecon.functions.documents import parse_document
from lakerecon.operators.manifests import MANIFEST_FILE_SCHEMA
from lakerecon.operators.pages import TOPIC_PAGE_SCHEMA
from tests.support.landing import topic


def get_parsable_texts(spark, schema, texts):
    parsed_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).withColumn("document", parse_document("text", schema))
    return {row.text for row in parsed_df.filter("document IS NOT NULL").collect()}


def test_accepts_missing_null_and_unknown_fields(spark):
    texts = {
        "{}",
        ' {"data": null, "metadata": null}\n',
        '{"data": [null, {}, {"spec": {"display_name": null, "table_formats": [null]}}]}',
        '{"data": [], "extra": {"phase": 3}, "damage": "x", "seal": false}',
        '{"extra": {"a": 1, "a": %s}}' % ("9" * 1200),
    }
    assert get_parsable_texts(spark, TOPIC_PAGE_SCHEMA, texts) == texts


@pytest.mark.parametrize(
    "texts",
    [
        pytest.param(
            [None, "", " ", "null", "5", '"a"', "[]", "[{}]", "<html>"], id="no object"
        ),
        pytest.param(
            ["{} x", "{}{}", "{},{}", "{}]", "{}]}", '{"data": []}}'],
            id="trailing text",
        ),
        pytest.param(
            [
                '{}],"closed":true} <html>502',
                '{},{"seal":["00"]}]} <html>502',
                '{}],"items":[{},{}',
                '{},{}],"other":[1',
            ],
            id="closing what it is wrapped in",
        ),
        pytest.param(
            ["{'data': []}", '{"x": NaN}', '{"data": [],}', '{"a\n": 1}'], id="not JSON"
        ),
        pytest.param(
            ['{"data": {}}', '{"data": [5]}', '{"metadata": []}'], id="wrong container"
        ),
        pytest.param(
            [
                '{"metadata": {"next": false}}',
                '{"data": [{"spec": {"display_name": 5}}]}',
                '{"data": [{"spec": {"table_formats": [["DELTA"]]}}]}',
            ],
            id="not text",
        ),
    ],
)
def test_rejects_malformed_json_and_schema_mismatches(spark, texts):
    assert get_parsable_texts(spark, TOPIC_PAGE_SCHEMA, texts) == set()


def test_rejects_body_truncated_at_any_offset(spark):
    full_body = json.dumps(
        {"data": [topic("a"), topic('b"]}')], "metadata": {"next": None}}
    )
    prefixes = [full_body[:length] for length in range(len(full_body) + 1)]
    assert get_parsable_texts(spark, TOPIC_PAGE_SCHEMA, prefixes) == {full_body}


def test_validates_maps_like_structs(spark):
    valid_texts = {"{}", '{"t": ["k", null], "u": null}', '{"t": [], "t": ["k"]}'}
    invalid_texts = {'{"t": "k"}', '{"t": [1]}', '["k"]', '{"t": ["k"]'}
    assert (
        get_parsable_texts(spark, MANIFEST_FILE_SCHEMA, valid_texts | invalid_texts)
        == valid_texts
    )
