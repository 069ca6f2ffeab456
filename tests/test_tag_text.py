"""Tests for converting labels and attributes to tag keys and values."""

import sys
from random import Random

from lakerecon.jobs import fetches
from tests.support.landing import make_entity, make_tag_page, make_page, make_scope
from tests.support.results import collect_sorted_rows


def sanitize_tag_keys(spark, landing, keys):
    landing.add("sync_scopes", make_scope())
    landing.add("tag_pages", make_tag_page(make_entity("t", *keys)))
    normalized_rows = collect_sorted_rows(
        fetches.normalize_tag_keys(spark, landing.path)
    )
    return {
        raw_key: tag_key or f"<{reason}>"
        for raw_key, tag_key, reason, _, _ in normalized_rows
    }


def format_tag_values(spark, landing, json_values):
    attributes = ",".join(f'{{"name": "k", "value": {value}}}' for value in json_values)
    entity_json = f'{{"qualifiedName": "svc:c:t", "business_metadata": [{attributes}]}}'
    landing.add("sync_scopes", make_scope())
    landing.add(
        "tag_pages", make_page(f'{{"data": {{"kafka_topic": [{entity_json}]}}}}')
    )
    value_rows = collect_sorted_rows(
        fetches.flatten_business_metadata(spark, landing.path), "item_no", "tag_value"
    )
    return {json_values[item_no]: tag_value for item_no, tag_value in value_rows}


def test_keys_are_sanitized_or_rejected(spark, landing):
    expected = {
        "PII": "PII",
        "cost.centre": "cost_centre",
        "x..y--z": "x_y_z",
        " (draft) ": "draft",
        "a,b=c/d:e'f;g`h": "a_b_c_d_e_f_g_h",
        "a_.b": "a__b",
        "__x__": "x",
        "-/-": "<empty>",
        "a@b": "<bad_character>",
        "é": "<bad_character>",
        "zero\u200bwidth": "<bad_character>",
    }
    assert sanitize_tag_keys(spark, landing, list(expected)) == expected


def test_all_unicode_whitespace_is_replaced_with_underscore(spark, landing):
    keys = [f"a{chr(code)}b" for code in range(sys.maxunicode) if chr(code).isspace()]
    assert sanitize_tag_keys(spark, landing, keys) == dict.fromkeys(keys, "a_b")


def test_non_null_json_values_are_converted_to_strings(spark, landing):
    expected = {
        '"true"': "true",
        '""': "",
        '"1.50"': "1.50",
        "true": "True",
        "false": "False",
        "0": "0",
        "9" * 45: "9" * 45,
        "1.0": "1.0",
        "-0.0": "-0.0",
        "72.50": "72.5",
        "1e2": "100.0",
        "0.001": "0.001",
        "0.00012": "1.2E-4",
        "10000000.0": "1.0E7",
        "2e23": "2.0E23",
        '[1.0, "1.0\\"", 2.5e7, null]': '[1.0,"1.0\\"",2.5E7,null]',
        '{"b": {"z": 1, "y": "😀"}, "a": []}': '{"a":[],"b":{"y":"😀","z":1}}',
    }
    assert format_tag_values(spark, landing, [*expected, "null"]) == expected


def test_valid_json_edge_cases_parse_without_data_loss(plain_spark, landing):
    expected = {
        '{"b": 0, "a": 1, "a": 2}': '{"a":1,"a":2,"b":0}',
        "9" * 1200: "9" * 1200,
        f"[1{'0' * 45}]": f"[1{'0' * 45}]",
        '[1e999, "1e999", " 1e999 ", "Infinity", -2.5E-400]': (
            '[1e999,"1e999"," 1e999 ","Infinity",-2.5E-400]'
        ),
        '{"😀": 1, "～": 2, "": 3, "a!": 4, "a": 5, "10": 6}': (
            '{"":3,"10":6,"a":5,"a!":4,"～":2,"😀":1}'
        ),
        '[[{"value": "1"}], {"\\u0076alue": "\'x", "a\\"value": ":"}]': (
            '[[{"value":"1"}],{"a\\"value":":","value":"\'x"}]'
        ),
        '"\'[1]"': "'[1]",
        '"{\\"value\\":\\"x\\"}"': '{"value":"x"}',
    }
    assert format_tag_values(plain_spark, landing, list(expected)) == expected


def test_floats_use_shortest_round_trip_representation(spark, landing):
    def get_significant_digits(text):
        return text.lower().split("e")[0].replace(".", "").strip("0")

    rng = Random(5)
    numbers = [
        repr(
            float(f"{rng.uniform(1, 10):.{rng.randint(1, 14)}f}e{rng.randint(-30, 30)}")
        )
        for _ in range(500)
    ]
    tag_values = format_tag_values(spark, landing, numbers)
    for number in numbers:
        assert (
            float(tag_values[number]),
            get_significant_digits(tag_values[number]),
        ) == (float(number), get_significant_digits(number))


def test_attributes_override_labels_and_later_items_take_precedence(spark, landing):
    attributes = {"a.b": "first", "a b": "second", "PII": "masked", "kept": None}
    landing.add("sync_scopes", make_scope())
    landing.add(
        "tag_pages",
        make_tag_page(make_entity("t", "PII", "pii", "kept", "kept", **attributes)),
    )
    assert collect_sorted_rows(
        fetches.merge_tags(spark, landing.path), "tag_key", "tag_value", "origin"
    ) == [
        ("PII", "masked", "attribute"),
        ("a_b", "second", "attribute"),
        ("kept", "true", "label"),
        ("pii", "true", "label"),
    ]
    collisions_df = fetches.tag_collisions(spark, landing.path)
    assert collect_sorted_rows(collisions_df, "tag_key", "lost_value") == [
        ("PII", "true"),
        ("a_b", "first"),
    ]


def test_entities_are_filtered_to_fetched_cluster(spark, landing):
    names = ["svc:c:t", ":c:", "svc:c:with:colons", "svc:other:t", "svc:c", None]
    landing.add("sync_scopes", make_scope(), make_scope("other", "o"))
    landing.add(
        "tag_pages", make_tag_page(*[{"qualifiedName": name} for name in names])
    )
    scoped_df = fetches.scope_tag_entities(spark, landing.path)
    assert collect_sorted_rows(scoped_df, "pos", "table_name") == [
        (0, "t"),
        (1, ""),
        (2, "with:colons"),
    ]
