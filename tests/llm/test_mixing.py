"""Tests for source mixing: per-source targets, even interleaving and output text."""

from collections import Counter, defaultdict
from importlib.resources import files
from itertools import accumulate, groupby
from math import gcd

import duckdb
import pytest

from lakerecon.llm import mixing, queries
from lakerecon.llm.corpus import read_table
from tests.llm.support import documents, generate_text
from tests.support.results import collect_sorted_rows

BLOCK_SIZE = 20
SOURCES = ["hot"] * 6 + ["B", "a", "é", "～", "😀", None]
CORPUS = [
    *((n, generate_text(n, 5 + n % 90), "ka", SOURCES[n % 12]) for n in range(480)),
    (500, "a tiny source\tof\x0bfour", "ka", "c"),
    (501, None, "ka", "only null"),
    (502, " \n", "ka", "hot"),
    (503, generate_text(1, 5000).replace("ka ", "ka\n\n"), "ka", "a"),
]


def assert_targets_equal_sql(result, docs):
    with duckdb.connect() as connection:
        connection.register(
            "documents", docs.select("doc_id", "text", "source").toArrow()
        )
        statement = (files("lakerecon.llm") / "sql" / "source_targets.sql").read_text()
        expected = sorted(connection.sql(statement).fetchall())
    actual = collect_sorted_rows(result, "doc_id", "size", "source_size", "target")
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


@pytest.fixture(scope="module")
def docs(spark_at_scale):
    return documents(spark_at_scale, CORPUS)


@pytest.fixture(scope="module")
def mix(docs):
    return mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs), block_words=BLOCK_SIZE
    )


def test_targets_match_iterative_redistribution(docs, mix):
    assert_targets_equal_sql(mix.documents, docs)
    assert collect_sorted_rows(
        mix.documents.filter("doc_id = 500"), "size", "target", "taken"
    ) == [(4, 12.0, 12)]


def test_sample_document_targets_match_reference_sql(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    assert_targets_equal_sql(
        queries.source_mix(spark, input_dir), read_table(spark, input_dir, "documents")
    )


def test_source_targets_are_met_and_distributed_across_documents(mix):
    sampled_word_counts = Counter()
    for row in mix.documents.collect():
        sampled_word_counts[row.source, row.target] += row.taken
        epochs = row.target // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    assert all(
        abs(word_count - target) <= 0.5
        for (_, target), word_count in sampled_word_counts.items()
    )


def test_blocks_have_equal_size_and_interleave_sources_proportionally(mix):
    slots = []
    chunks = collect_sorted_rows(mix.pieces, "slot", "position", "taken", "source")
    for expected_slot, (slot, block) in enumerate(
        groupby(chunks, lambda chunk: chunk[0])
    ):
        _, positions, word_counts, sources = zip(*block)
        assert (slot, len(set(sources))) == (expected_slot, 1)
        assert list(positions) == [0, *accumulate(word_counts[:-1])]
        slots.append((sources[0], sum(word_counts)))

    total_counts = Counter(source for source, _ in slots)
    running_counts = Counter()
    for slots_seen, (source, word_counts) in enumerate(slots, 1):
        running_counts[source] += 1
        assert (
            word_counts == BLOCK_SIZE or running_counts[source] == total_counts[source]
        )
        assert all(
            abs(running_counts[name] - slots_seen * total_counts[name] / len(slots)) < 3
            for name in total_counts
        )


def test_chunks_of_each_epoch_concatenate_to_document_prefix(docs, mix):
    epoch_texts = defaultdict(str)
    chunks = collect_sorted_rows(
        mixing.attach_mix_texts(docs, mix),
        "doc_id",
        "epoch",
        "first_word",
        "taken",
        "text",
    )
    for doc_id, epoch, _, word_count, text in chunks:
        assert len(text.encode().split()) == word_count
        epoch_texts[doc_id, epoch] += text
    original_texts = {row[0]: row[1] for row in CORPUS}
    assert all(
        original_texts[doc_id].startswith(text)
        for (doc_id, _), text in epoch_texts.items()
    )
    assert len(chunks) == mix.pieces.count()


def test_mix_depends_on_seed_but_not_row_order(spark, mix):
    def mix_with_seed(seed):
        reversed_docs = documents(spark, CORPUS[::-1], partitions=5)
        weights = mixing.assign_round_robin_weights(reversed_docs)
        return mixing.mix_sources(
            reversed_docs, weights, block_words=BLOCK_SIZE, seed=seed
        ).pieces

    columns = ("slot", "position", "doc_id", "taken")
    assert (
        collect_sorted_rows(mix_with_seed(0), *columns)
        == collect_sorted_rows(mix.pieces, *columns)
        != collect_sorted_rows(mix_with_seed(1), *columns)
    )


def test_handles_edge_case_rows_and_weights(spark):
    same_source_rows = [(1, "a b", "ka", "x")] * 2 + [
        (1, "c d e", "ka", "x"),
        (None, "f", None, "x"),
    ]
    docs = documents(
        spark,
        [*same_source_rows, (2, "unweighted", "ka", "y"), (3, "refused", "ka", "z")],
    )
    weights = spark.createDataFrame(
        [("x", 1.0), ("z", float("nan"))], ["source", "weight"]
    )
    mix = mixing.mix_sources(docs, weights, share=10, max_epochs=2)
    sampled_word_counts = collect_sorted_rows(mix.documents, "doc_id", "taken")
    assert sampled_word_counts == [(None, 2), (1, 4), (1, 4), (1, 6), (2, 0), (3, 0)]
    text_counts = Counter(
        text
        for (text,) in collect_sorted_rows(mixing.attach_mix_texts(docs, mix), "text")
    )
    assert text_counts == {"a b": 4, "c d e": 2, "f": 2}


def test_corpus_without_words_produces_no_chunks(spark):
    docs = documents(spark, [(1, None), (2, "")])
    mix = mixing.mix_sources(docs, mixing.assign_round_robin_weights(docs))
    assert (
        collect_sorted_rows(mix.documents, "size", "target", "taken")
        == [(0, 0.0, 0)] * 2
    )
    assert mix.pieces.isEmpty()


@pytest.mark.parametrize("slots", [1, 2, 6, 1000, 30030, 2**34, 6469693230])
def test_stride_is_coprime_with_slot_count(slots):
    assert gcd(mixing.find_golden_stride(slots), slots) == 1
