"""Tests for content-defined chunking and substring deduplication."""

from collections import defaultdict
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from lakerecon.llm import queries, substrings
from lakerecon.llm.corpus import read_table
from lakerecon.llm.substrings import WINDOW_WORDS, split_into_chunks
from tests.llm.support import documents, generate_text
from tests.support.results import collect_sorted_rows


def test_gear_hash_matches_sequential_rolling_hash():
    code_points = np.array(
        [ord(character) for character in generate_text(0, 20, "ru")], np.uint32
    )
    rolling_hash, expected = 0, []
    for code_point in code_points:
        rolling_hash = (
            2 * rolling_hash + int(substrings.compute_gear_hashes(code_point[None])[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert substrings.compute_gear_hashes(code_points).tolist() == expected


@given(st.lists(st.text("ab é.\n中", max_size=200), min_size=1, max_size=4))
def test_chunks_cover_full_text_and_are_independent_of_batching(texts):
    for text, chunks in zip(texts, split_into_chunks(texts)):
        assert (chunks.edges[0], chunks.edges[-1]) == (0, len(text))
        assert chunks.words.max() <= WINDOW_WORDS
        assert all(map(np.array_equal, chunks, split_into_chunks([text])[0]))


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(1, 5000)
    before, after = split_into_chunks([text, f"{text[:9000]}an insertion{text[9000:]}"])
    assert len(before.digests) > 600
    assert 1 <= len(set(after.digests) - set(before.digests)) <= 5


def test_texts_can_be_reconstructed_from_deduplicated_chunks(spark):
    texts = {
        n: f"{generate_text(n, n)} 😀\n{generate_text(0, 500)}" for n in range(20)
    } | {20: ""}
    chunks = collect_sorted_rows(
        substrings.chunk_texts(documents(spark, texts.items()))
    )
    chunks_by_digest = {digest: chunk for _, _, digest, chunk in chunks}
    reconstructed = defaultdict(str)
    for doc_id, _, digest, _ in chunks:
        reconstructed[doc_id] += chunks_by_digest[digest]
    assert reconstructed == texts
    assert len(chunks_by_digest) < len(chunks) / 8


def test_removes_duplicate_fifty_word_passages_and_preserves_other_text(spark_at_scale):
    rng, texts, passages = Random(0), {}, {}
    for n in range(200):
        letters = " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=50))
        passages[n] = letters if n % 2 else generate_text(n, 50, "sh")
        for doc_id in (n, 1000 + n):
            prefix, suffix = (
                generate_text(doc_id + offset, rng.randrange(30))
                for offset in (5000, 9000)
            )
            texts[doc_id] = (
                f"{prefix} {passages[n]} {suffix} own{doc_id} {generate_text(0, 18, 'ru')}"
            )
    for row in substrings.remove_duplicate_passages(
        documents(spark_at_scale, texts.items())
    ).collect():
        text = texts[row.doc_id]
        assert row.repeated_chars > 0
        if row.doc_id < 1000:
            assert (row.text, row.removed) == (text, [])
        else:
            ((start, end, first_doc_id),) = row.removed
            assert first_doc_id == row.doc_id - 1000
            assert text[start:end] in f" {passages[first_doc_id]} "
            assert (row.text, row.removed_chars) == (
                text[:start] + text[end:],
                end - start,
            )


def test_handles_edge_case_rows(spark):
    text = generate_text(1, 100)
    long_text = generate_text(2, 90_000)
    edge_cases = [
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (3, None),
        (4, ""),
        (5, f"{long_text} {long_text}"),
    ]
    rows = collect_sorted_rows(
        substrings.remove_duplicate_passages(documents(spark, edge_cases)),
        "doc_id",
        "text",
    )
    assert rows[:-1] == [
        (None, text),
        (1, text),
        (1, text),
        (2, ""),
        (3, None),
        (4, ""),
    ]
    assert rows[-1][1].startswith(long_text)
    assert len(rows[-1][1]) < len(long_text) + 300
    assert substrings.remove_duplicate_passages(documents(spark, [])).isEmpty()


def test_removes_long_duplicate_passages_from_sample_documents(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    seen_hashes, expected_ids = set(), set()
    for doc_id, text in collect_sorted_rows(
        read_table(spark, sf_dir, "documents"), "doc_id", "text"
    ):
        words = [word for word in text.split(" ") if any(map(str.isalnum, word))]
        passage_hashes = {
            hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)
        }
        expected_ids |= {doc_id} if passage_hashes & seen_hashes else set()
        seen_hashes |= passage_hashes
    modified_df = queries.substring_dedup(spark, sf_dir).filter("removed_chars > 0")
    assert len(expected_ids) > 100
    assert expected_ids <= {
        doc_id for (doc_id,) in collect_sorted_rows(modified_df, "doc_id")
    }
