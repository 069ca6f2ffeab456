"""Tests for approximate jobs, validated against brute-force results and held-out labels."""

import math
from collections import defaultdict
from random import Random

import pytest

from lakerecon.jobs import stewardship, timelines
from lakerecon.operators import pii_model, similarity
from lakerecon.sources.inputs import Inputs
from tests.support.landing import (
    timestamp_at,
    columns,
    delta_key,
    make_event,
    make_topic_page,
    make_status_reading,
    make_scope,
    table,
    topic,
)
from tests.support.results import collect_sorted_rows, read_output_table


def assert_similar_tables_correct(spark, input_dir):
    inputs = Inputs(spark, str(input_dir))
    pii_tables = {
        row[:2]
        for row in collect_sorted_rows(inputs.read("catalog_tags"))
        if row[2] == "PII"
    }
    column_sets = defaultdict(set)
    for row in inputs.read("catalog_tables").collect():
        for column in row.table_columns or []:
            if column and column.name is not None:
                column_sets[row.schema_name, row.table_name].add(
                    column.name.encode().lower()
                )

    def jaccard(left, right):
        return len(column_sets[left] & column_sets[right]) / len(
            column_sets[left] | column_sets[right]
        )

    expected_keys = [
        key
        for key in column_sets.keys() - pii_tables
        if any(
            jaccard(key, pii_key) >= 0.8 for pii_key in pii_tables & column_sets.keys()
        )
    ]
    actual = collect_sorted_rows(
        stewardship.similar_untagged_tables(spark, str(input_dir))
    )
    assert expected_keys
    assert [row[:2] for row in actual] == sorted(expected_keys)
    for row in actual:
        assert row[2:4] in pii_tables
        assert row[4] == jaccard(row[:2], row[2:4]) >= 0.8


def test_similar_tables_match_brute_force_on_sample_data(spark, data_dir):
    assert_similar_tables_correct(spark, data_dir / "sf0.01")


def test_similar_tables_finds_match_among_many_near_misses(spark, landing):
    common_columns = [f"c{n}" for n in range(12)]
    tagged = {f"m{n}": columns(*common_columns, f"a{n}", f"b{n}") for n in range(300)}
    tagged |= {"tiny": columns("X"), "four": columns(*"pqrs"), "none": None}
    untagged = {
        f"u{n}": columns(*common_columns, f"a{n * 20}", "other") for n in range(30)
    }
    untagged |= {
        "twin": [*columns("x", "X", None), None],
        "five": columns(*"pqrst"),
        "empty": [],
    }
    all_tables = tagged | untagged
    landing.add(
        "catalog_tables", *[table(name, cols=all_tables[name]) for name in all_tables]
    )
    landing.add("catalog_tags", *[("s", name, "PII", None) for name in tagged])
    landing.add("catalog_tags", ("s", "u0", "pii", "true"))
    assert_similar_tables_correct(spark, landing.path)


@pytest.mark.parametrize(("own_columns", "matches"), [(1, 1000), (2, 0)])
def test_similar_tables_avoids_all_pairs_comparison(
    spark, landing, monkeypatch, own_columns, matches
):
    common_columns = [f"c{n}" for n in range(10)]
    tagged = [
        table(f"m{n}", cols=columns(*common_columns, f"m{n}")) for n in range(1000)
    ]
    untagged = [
        table(
            f"u{n}",
            cols=columns(*common_columns, *[f"u{n}_{i}" for i in range(own_columns)]),
        )
        for n in range(1000)
    ]
    landing.add("catalog_tables", *tagged, *untagged)
    landing.add("catalog_tags", *[(*row[:2], "PII", "true") for row in tagged])
    original_best_matches = similarity._best_matches
    comparison_counts = []

    def best_matches_spy(pairs_df, *args):
        comparison_counts.append(
            pairs_df.select("set_id", "marked_id").distinct().count()
        )
        return original_best_matches(pairs_df, *args)

    monkeypatch.setattr(similarity, "_best_matches", best_matches_spy)
    assert stewardship.similar_untagged_tables(spark, landing.path).count() == matches
    assert (
        sum(comparison_counts)
        <= matches * similarity.BUCKETS_PER_SET * similarity.ROUND_GROWTH_FACTOR
    )


def test_pii_scores_separate_held_out_tables(spark, spark_at_scale, data_dir, tmp_path):
    input_dir = str(data_dir / "sf0.01")
    scores = collect_sorted_rows(
        stewardship.suggest_pii_tags(spark, input_dir, tmp_path)
    )
    positives, negatives = (
        [row[3] for row in scores if row[2] is label] for label in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    auc = u_statistic / (len(positives) * len(negatives))
    assert auc > 0.9
    assert all(0 <= row[3] <= 1 for row in scores)
    predicted_positives = [score for score in positives + negatives if score > 0.5]
    assert sum(predicted_positives) == pytest.approx(
        sum(score > 0.5 for score in positives), rel=0.05
    )
    assert collect_sorted_rows(read_output_table(tmp_path, "quality"), "auc") == [
        (pytest.approx(auc),)
    ]
    assert (
        collect_sorted_rows(stewardship.suggest_pii_tags(spark_at_scale, input_dir))
        == scores
    )

    model_df = spark.createDataFrame(read_output_table(tmp_path, "model"))
    rescored_df = pii_model.score_unlabelled(
        Inputs(spark, input_dir).read("catalog_tables"), model_df
    )
    unlabelled = {
        (schema, name, score) for schema, name, label, score in scores if label is None
    }
    assert unlabelled <= set(collect_sorted_rows(rescored_df))


def test_pii_score_does_not_leak_own_label(spark, landing):
    def compute_scores():
        return dict(
            collect_sorted_rows(
                stewardship.suggest_pii_tags(spark, landing.path), "table_name", "score"
            )
        )

    pii_columns = columns("id", "homeAddress")
    non_pii_columns = [*columns("id", "voltage", None), None]
    names = [f"t{n}" for n in range(80)]
    landing.add(
        "catalog_tables",
        *[
            table(name, cols=pii_columns if n % 2 else non_pii_columns)
            for n, name in enumerate(names)
        ],
        table("unseen", cols=columns("billing_address")),
        table("unnamed", cols=columns(None)),
    )
    landing.add("catalog_tags", *[("s", name, "team", "x") for name in names])
    assert compute_scores() == dict.fromkeys([*names, "unseen"], 0.5)

    landing.add("catalog_tags", *[("s", name, "PII", "true") for name in names[3::2]])
    before = compute_scores()
    landing.add("catalog_tags", ("s", "t1", "PII", "true"))
    after = compute_scores()
    assert after["t1"] == before["t1"] > 0.5 > after["t0"]
    assert after["unseen"] != before["unseen"]
    assert after["unseen"] > 0.5


def test_cardinalities_are_within_five_percent(spark, landing):
    sizes = [1, 3, 40, 2_000, 60_000]
    tags = [
        (f"s{n % 900}", f"t{n}", str(size), f"v{n}")
        for size in sizes
        for n in range(size)
    ]
    landing.add(
        "catalog_tags", *tags, ("s", "a", "blank", None), ("s", "b", "blank", "")
    )
    result_df = stewardship.approx_tag_cardinality(spark, landing.path)
    estimates = {key: counts for key, *counts in collect_sorted_rows(result_df)}
    assert estimates["blank"] == [2, 1, 1]
    for size in sizes:
        assert estimates[str(size)][0] == size
        assert estimates[str(size)][1:] == pytest.approx(
            [size, min(size, 900)], rel=0.05
        )


def test_stall_detection_uses_per_table_commit_cadence(spark, landing, tmp_path):
    week, rng = 7 * 1440, Random(4)
    hourly = [minute + rng.uniform(0, 9) for minute in range(0, week - 10, 60)]
    commit_minutes = {
        "steady": hourly,
        "stopped": hourly[:-8],
        "stopped_again": hourly[:40] + hourly[90:-8],
        "paused": hourly[:-8],
        "not_read_since": hourly[:-8],
        "nightly_bursts": [day * 1440 + step for day in range(7) for step in range(45)],
        "constant": [week - 600 + step / 2 for step in range(900)],
        "one_burst": [step / 6 for step in range(235)],
        "just_begun": [week - 30],
        "never_read": hourly[:-8],
        "unused": [],
    }
    commits = [
        (name, minute) for name, minutes in commit_minutes.items() for minute in minutes
    ]
    events = [
        make_event(n, delta_key(name, n), minute)
        for n, (name, minute) in enumerate(commits)
    ]
    latest_readings = {
        "paused": ("SUSPENDED", week),
        "not_read_since": ("RUNNING", 0),
        "never_read": (None, week),
    }
    # The week starts on Monday, so these tables are idle after Friday, as in the prior three weeks.
    weekdays = [day for day in range(-21, 7) if day % 7 < 5]
    workday_minutes = [
        day * 1440 + hour * 60 for day in weekdays for hour in range(9, 18)
    ]
    reports = [("office", minute) for minute in [*workday_minutes, 10**7]]
    reports += [("closed_office", minute) for minute in workday_minutes[:-72]]
    names = [*commit_minutes, "office", "closed_office"]
    landing.add("sync_scopes", make_scope())
    landing.add("topic_pages", make_topic_page(*map(topic, names)))
    landing.add("storage_events", *events, *events[::3])
    landing.add(
        "commit_reports",
        *[(n, "c", name, timestamp_at(m)) for n, (name, m) in enumerate(reports)],
    )
    landing.add(
        "phase_readings",
        *[
            make_status_reading(n, t, *latest_readings.get(t, ("RUNNING", week)))
            for n, t in enumerate(names)
        ],
        make_status_reading(-1, "stopped", None, week),
    )

    def get_statuses(**options):
        status_df = timelines.detect_stalled_tables(
            spark, landing.path, tmp_path, **options
        )
        return dict(collect_sorted_rows(status_df, "table_name", "status"))

    stalled = ["closed_office", "constant", "one_burst", "stopped", "stopped_again"]
    expected = {
        **dict.fromkeys(stalled, "stalled"),
        **dict.fromkeys(
            ["just_begun", "nightly_bursts", "office", "steady"], "on_time"
        ),
        "paused": "not_running",
        "not_read_since": "phase_outdated",
        "never_read": "phase_unknown",
        "unused": "no_commits",
    }
    assert get_statuses() == expected
    assert [
        name
        for (name,) in collect_sorted_rows(
            read_output_table(tmp_path, "stalled_tables"), "table_name"
        )
    ] == stalled
    landing.add(
        "storage_events", make_event(-1, None, 10**7, kind="test", bucket="s3://other")
    )
    assert get_statuses() == expected
    assert get_statuses(as_of="2025-03-09T12:00")["stopped"] == "on_time"


def test_stall_detection_has_low_error_rates_on_random_commit_intervals(spark, landing):
    week, rng, commits = 7 * 1440, Random(6), []
    healthy = {f"healthy{n}": rng.uniform(30, 1500) for n in range(400)}
    stopped = {f"stopped{n}": rng.uniform(30, 180) for n in range(100)}
    for name, mean_interval in (healthy | stopped).items():
        minute, end = 0.0, week - 3 * 1440 if name in stopped else week
        while (minute := minute + rng.expovariate(1 / mean_interval)) < end:
            commits += [(name, minute - step / 2) for step in range(rng.randint(1, 4))]

    names = [*healthy, *stopped]
    landing.add("sync_scopes", make_scope())
    landing.add("topic_pages", make_topic_page(*map(topic, names)))
    landing.add(
        "phase_readings",
        *[make_status_reading(n, t, "RUNNING", week) for n, t in enumerate(names)],
    )
    events = [
        make_event(n, delta_key(name, n), minute)
        for n, (name, minute) in enumerate(commits)
    ]
    landing.add("storage_events", *events)

    status_df = timelines.detect_stalled_tables(spark, landing.path)
    flagged = {
        name
        for (name,) in collect_sorted_rows(status_df.filter("stalled"), "table_name")
    }
    assert len(flagged & healthy.keys()) <= 0.02 * len(healthy)
    assert len(flagged & stopped.keys()) >= 0.95 * len(stopped)
