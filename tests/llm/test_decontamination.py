"""Tests for benchmark decontamination, checked against brute-force alignment."""

from itertools import combinations
from random import Random

import pytest

from lakerecon.llm import bloom, decontamination, queries
from lakerecon.llm.corpus import SCHEMAS, read_table
from lakerecon.llm.decontamination import SEED_MASKS, MIN_MATCHING_WORDS, WINDOW_WORDS
from lakerecon.scaling.joins import not_matching
from tests.llm.support import (
    documents,
    tokenize_words,
    generate_text,
    replace_words,
    with_conflicting_columns,
)
from tests.support.results import collect_sorted_rows

BENCHMARK_ITEMS = {
    1: generate_text(1, 40),
    2: generate_text(2, 14),
    3: generate_text(3, 8),
    4: generate_text(4, 300),
    5: generate_text(5, 6),
}


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(list(items), SCHEMAS["benchmark"]).coalesce(1)
    )


def brute_force_alignments(text, item):
    """Yield the number of matching words in qualifying windows, for each alignment that has any."""
    doc_words = tokenize_words(text)
    item_words = tokenize_words(item)
    matches_by_offset = {}
    for pos, word in enumerate(doc_words):
        for item_pos in (
            item_pos
            for item_pos, item_word in enumerate(item_words)
            if item_word == word
        ):
            matches_by_offset.setdefault(pos - item_pos, []).append(pos)
    for positions in matches_by_offset.values() if len(item_words) >= 7 else ():
        windows = [
            [pos for pos in positions if 0 <= pos - start < 15] for start in positions
        ]
        qualifying_positions = {
            pos
            for window in windows
            if len(window) >= min(12, len(item_words))
            for pos in window
        }
        if qualifying_positions:
            yield len(qualifying_positions)


def test_seed_masks_tolerate_any_three_substitutions():
    shifted_seeds = [
        {shift + pos for pos, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for shift in range(WINDOW_WORDS - len(mask) + 1)
    ]
    for replaced in combinations(
        range(WINDOW_WORDS), WINDOW_WORDS - MIN_MATCHING_WORDS
    ):
        assert any(seed.isdisjoint(replaced) for seed in shifted_seeds)


@pytest.mark.parametrize("cell_bits", [22, 1], ids=["roomy filter", "saturated filter"])
def test_overlaps_match_brute_force(spark_at_scale, monkeypatch, cell_bits):
    monkeypatch.setattr(bloom, "_MAX_CELL_BITS", cell_bits)
    rng, texts = Random(3), {}
    for doc_id in range(150):
        words = BENCHMARK_ITEMS[doc_id % 5 + 1].split()[rng.choice([0, 0, 3]) :]
        positions = rng.sample(
            range(len(words)), int(len(words) * rng.choice([0, 0.15, 0.4]))
        )
        injected_text = replace_words(" ".join(words), positions)
        padding = [
            generate_text(1000 * side + doc_id, rng.choice([0, 50, 130]))
            for side in (1, 2)
        ]
        texts[doc_id] = (
            f"{padding[0]} {injected_text.upper()}, {padding[1]}"
            * rng.choice([1, 1, 2])
        )
    overlaps = decontamination.find_overlaps(
        documents(spark_at_scale, texts.items()),
        create_benchmark_df(spark_at_scale, BENCHMARK_ITEMS.items()),
    )
    expected = sorted(
        (doc_id, item_id, matched_words)
        for doc_id, text in texts.items()
        for item_id, item in BENCHMARK_ITEMS.items()
        for matched_words in brute_force_alignments(text, item)
    )
    assert len(expected) > 60
    assert (
        collect_sorted_rows(overlaps, "doc_id", "item_id", "matched_words") == expected
    )


def test_finds_item_with_every_fifth_word_replaced_in_long_text(spark):
    injected_text = replace_words(BENCHMARK_ITEMS[1], range(2, 40, 5))
    prefix = f"😀 {generate_text(9, 80_000)} "
    docs = documents(spark, [(1, f"{prefix}{injected_text}. {generate_text(8, 10)}")])
    overlaps = decontamination.find_overlaps(
        docs, create_benchmark_df(spark, BENCHMARK_ITEMS.items())
    )
    assert collect_sorted_rows(overlaps) == [
        (1, 1, len(prefix), len(prefix) + len(injected_text), 32, 40)
    ]


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    contaminated_text = f"so {BENCHMARK_ITEMS[2]}"
    clean_text = generate_text(7, 30)
    edge_cases = [
        (None, contaminated_text),
        (None, clean_text),
        (1, contaminated_text),
        (1, contaminated_text),
        (1, clean_text),
        (2, None),
        (3, ""),
    ]
    docs = documents(spark, edge_cases)
    items = create_benchmark_df(
        spark,
        [
            (9, BENCHMARK_ITEMS[2]),
            (2, BENCHMARK_ITEMS[2]),
            (2, BENCHMARK_ITEMS[2]),
            (3, None),
            (None, ""),
        ],
    )
    flags = collect_sorted_rows(decontamination.flag_contaminated(docs, items))
    assert flags == [
        *[(None, False, 0, []), (None, True, 14, [2])],
        *[(1, False, 0, []), (1, True, 14, [2]), (1, True, 14, [2])],
        *[(2, False, 0, []), (3, False, 0, [])],
    ]
    clean_rows = collect_sorted_rows(
        decontamination.drop_contaminated(docs, items), "doc_id", "text"
    )
    assert clean_rows == [(None, clean_text), (1, clean_text), (2, None), (3, "")]


@pytest.mark.parametrize(("cell_bits", "most_joined"), [(22, 220), (1, 2000)])
def test_clean_rows_are_retained_and_bypass_anti_join(
    spark_at_scale, monkeypatch, cell_bits, most_joined
):
    join_input_counts = []

    def count_and_join(candidates, *args):
        join_input_counts.append(candidates.count())
        return not_matching(candidates, *args)

    monkeypatch.setattr(bloom, "_MAX_CELL_BITS", cell_bits)
    monkeypatch.setattr(decontamination, "not_matching", count_and_join)
    texts = [
        (n, generate_text(100 + n, 20) if n % 10 else BENCHMARK_ITEMS[2])
        for n in range(2000)
    ]
    clean_docs = decontamination.drop_contaminated(
        documents(spark_at_scale, texts),
        create_benchmark_df(spark_at_scale, BENCHMARK_ITEMS.items()),
    )
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == [
        (n, text) for n, text in texts if n % 10
    ]
    assert 200 <= sum(join_input_counts) <= most_joined


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, BENCHMARK_ITEMS[1])])
    flags = decontamination.flag_contaminated(docs, create_benchmark_df(spark, []))
    assert collect_sorted_rows(flags) == [(1, False, 0, [])]
    items = create_benchmark_df(spark, BENCHMARK_ITEMS.items())
    assert decontamination.flag_contaminated(documents(spark, []), items).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    items, docs = (
        [
            (row[0], " ".join(tokenize_words(row[1])))
            for row in collect_sorted_rows(read_table(spark, input_dir, name))
        ]
        for name in ("benchmark", "documents")
    )
    expected = [
        (doc_id, any(item in text for _, item in items)) for doc_id, text in docs
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_overlap(spark, input_dir), "doc_id", "contaminated"
        )
        == expected
    )
