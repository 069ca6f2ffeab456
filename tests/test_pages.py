"""Tests for snapshot completeness checks. The failed API responses are synthetic."""

from lakerecon.jobs.fetches import check_tag_fetches, scan_tag_entities
from lakerecon.jobs.listings import check_topic_listings, scan_topics
from lakerecon.operators.pages import TAG_PAGE_SIZE
from tests.support.landing import (
    make_entity,
    make_tag_page,
    make_topic_page,
    make_page,
    topic,
)
from tests.support.results import collect_sorted_rows, read_output_table


def test_listing_status_reports_first_failed_check(spark, landing, tmp_path):
    landing.add(
        "topic_pages",
        *[
            make_topic_page(snapshot=1, more=True),
            make_topic_page(snapshot=1, page_no=1),
        ]
        * 2,
        make_page("<html>", snapshot=2),
        make_page(None, snapshot=2, page_no=2, ok=False),
        make_page('{"data": [', snapshot=3, page_no=1),
        make_topic_page(snapshot=4, page_no=1, more=True),
        make_topic_page(snapshot=5, page_no=-1, more=True),
        make_topic_page(snapshot=5, page_no=1),
        make_topic_page(snapshot=6, more=True),
    )
    status_df = check_topic_listings(spark, landing.path, tmp_path)
    assert collect_sorted_rows(
        status_df, "snapshot_id", "pages", "status", "is_newest"
    ) == [
        (1, 2, "complete", False),
        (2, 2, "request_failed", False),
        (3, 1, "corrupt", False),
        (4, 1, "gap", False),
        (5, 2, "gap", False),
        (6, 1, "unfinished", True),
    ]
    assert collect_sorted_rows(
        read_output_table(tmp_path, "quarantined_topic_pages"), "fault", "body"
    ) == [
        ("corrupt", "<html>"),
        ("corrupt", '{"data": ['),
        ("request_failed", None),
    ]


def test_scan_topics_skips_valid_pages_of_incomplete_listing(spark, landing):
    landing.add(
        "topic_pages",
        make_topic_page(topic("a"), topic("a"), snapshot=1, more=True),
        make_topic_page(topic("b", formats=[]), snapshot=1, page_no=1),
        make_topic_page(topic("c"), snapshot=2, more=True),
    )
    topics_df = scan_topics(spark, landing.path)
    assert collect_sorted_rows(
        topics_df, "page_no", "pos", "topic_name", "table_formats"
    ) == [
        (0, 0, "a", "DELTA"),
        (0, 1, "a", "DELTA"),
        (1, 0, "b", ""),
    ]


def test_full_tag_page_requires_next_page(spark, landing):
    page_entities = [make_entity(f"t{n}") for n in range(TAG_PAGE_SIZE)]
    error_response = {
        "data": {"kafka_topic": [make_entity("t")]},
        "errors": [{"message": "busy"}],
    }
    landing.add(
        "tag_pages",
        make_tag_page(*page_entities, snapshot=1),
        make_tag_page(make_entity("last"), snapshot=1, page_no=1),
        make_tag_page(*page_entities, snapshot=2),
        make_page(error_response, snapshot=3),
        make_page({"data": None, "errors": []}, snapshot=4),
    )
    assert collect_sorted_rows(
        check_tag_fetches(spark, landing.path), "snapshot_id", "status"
    ) == [
        (1, "complete"),
        (2, "unfinished"),
        (3, "service_error"),
        (4, "complete"),
    ]
    assert scan_tag_entities(spark, landing.path).count() == TAG_PAGE_SIZE + 1


def test_edge_case_json_from_other_cluster_does_not_fail_fetch(plain_spark, landing):
    def make_body(value):
        entity_json = f'{{"qualifiedName": "svc:other:t", "business_metadata": [{{"value": {value}}}]}}'
        return f'{{"data": {{"kafka_topic": [{entity_json}]}}}}'

    bodies = [
        *map(make_body, ['{"a":1,"a":2}', "9" * 1200, "1e999", "01e999"]),
        '{"data": 1e999}',
    ]
    landing.add(
        "tag_pages", *[make_page(body, snapshot=n) for n, body in enumerate(bodies)]
    )
    status_rows = collect_sorted_rows(
        check_tag_fetches(plain_spark, landing.path), "snapshot_id", "status"
    )
    assert [status for _, status in status_rows] == ["complete"] * 3 + ["corrupt"] * 2
