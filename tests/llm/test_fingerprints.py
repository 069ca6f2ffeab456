"""Tests for prefix hashes, checked against direct character comparison."""

from os.path import commonprefix

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lakerecon.llm.fingerprints import (
    BASES,
    PRIMES,
    PrefixHashes,
    find_longest_common_extensions,
    compute_fingerprints,
)
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support.results import collect_sorted_rows

TEXT_STRATEGY = st.text("ab\0😀", max_size=12)


def plain_fingerprint(text):
    residues = [
        sum((ord(char) + 1) * pow(base, pos, prime) for pos, char in enumerate(text))
        % prime
        for base, prime in zip(BASES, PRIMES)
    ]
    return "".join(f"{number:08x}" for number in [len(text), *residues])


@given(st.lists(TEXT_STRATEGY, max_size=4))
@example(["\U0010ffff" * 5000, generate_text(0, 600)[:3192], "at a block's start"])
@settings(deadline=None)
def test_fingerprints_match_polynomial_hash_of_each_text(texts):
    assert PrefixHashes(texts).fingerprints() == list(map(plain_fingerprint, texts))


@given(TEXT_STRATEGY)
def test_extensions_match_character_comparison_at_all_offsets(text):
    hashes = PrefixHashes([text])
    left_offsets, right_offsets = np.indices((len(text) + 1,) * 2).reshape(2, -1)
    forward_lengths = hashes.extensions(
        left_offsets, right_offsets, len(text) - np.maximum(left_offsets, right_offsets)
    )
    backward_lengths = hashes.extensions(
        left_offsets,
        right_offsets,
        np.minimum(left_offsets, right_offsets),
        backwards=True,
    )
    for left, right, forward_length, backward_length in zip(
        left_offsets, right_offsets, forward_lengths, backward_lengths
    ):
        assert forward_length == len(commonprefix([text[left:], text[right:]]))
        assert backward_length == len(
            commonprefix([text[:left][::-1], text[:right][::-1]])
        )


def test_distinguishes_texts_that_collide_modulo_a_power_of_two():
    thue_morse = [
        "".join(pair[n.bit_count() % 2] for n in range(4096)) for pair in ("ab", "ba")
    ]
    assert len(set(PrefixHashes(thue_morse).fingerprints())) == 2


def test_similarity_is_common_prefix_and_suffix_ratio(spark):
    long_text = generate_text(0, 100_000)
    pairs = [
        (0, "same 😀", "same 😀"),
        (1, "abcXXfg", "abcYYYYYfg"),
        (2, "aaaa", "aa"),
        (3, None, ""),
        (4, "text", None),
        (5, long_text, f"{long_text[:500_000]}!{long_text[500_001:]}"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(pairs, "doc_id int, text string, new string")
    )
    result = compute_fingerprints(docs, ["new"])
    assert collect_sorted_rows(
        result, "doc_id", "new_prefix", "new_suffix", "new_likeness"
    ) == [
        (0, 6, 0, 1.0),
        (1, 3, 2, 0.5),
        (2, 2, 0, 0.5),
        (3, 0, 0, 1.0),
        (4, 0, 0, 0.0),
        (5, 500_000, len(long_text) - 500_001, 1 - 1 / len(long_text)),
    ]


def test_handles_nulls_duplicates_and_empty_input(spark):
    result = compute_fingerprints(
        documents(spark, [(None, "é"), (1, None), (2, ""), (3, "é"), (3, "é")])
    )
    accented = (1, plain_fingerprint("é"))
    empty = (0, "0" * 32)
    assert collect_sorted_rows(result) == [
        (None, *accented),
        (1, *empty),
        (2, *empty),
        (3, *accented),
        (3, *accented),
    ]
    assert compute_fingerprints(documents(spark, [])).isEmpty()


def test_supports_multiple_extension_queries_per_pair(spark):
    pairs = [
        (0, "banana", "ananas", [1, 3, 0, 1, -1, 99, None, 5], [0, 0, 0, 2, 0, 0, 0]),
        (1, None, "a", [0], [0]),
        (2, "a", "a", None, [0]),
    ]
    schema = "doc_id int, text string, other string, starts array<int>, other_starts array<int>"
    extensions = find_longest_common_extensions(spark.createDataFrame(pairs, schema))
    assert collect_sorted_rows(extensions) == [
        (0, [5, 3, 0, 3, 0, 0, 0]),
        (1, [0]),
        (2, []),
    ]
