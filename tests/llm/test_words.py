"""Tests for the array helpers shared by all text operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakerecon.llm import batches
from lakerecon.llm.boosting import fit_classifier, fit_isotonic
from lakerecon.llm.words import WordSpans, hash_strings, join_texts
from tests.llm.support import tokenize_words
from tests.support.results import collect_sorted_rows


@given(st.lists(st.text("abÉé9 _-.\n😀ßЖ", max_size=30), max_size=5))
def test_tokens_and_hashes_are_independent_of_adjacent_texts(texts):
    words = WordSpans(join_texts(texts))
    assert words.per_text(words.strings()) == [tokenize_words(text) for text in texts]
    assert words.hashes().tolist() == hash_strings(words.strings()).tolist()


def test_scripts_without_spaces_are_tokenized_per_character():
    assert WordSpans(join_texts(["abc中文def かな"])).strings() == [
        "abc",
        "中",
        "文",
        "def",
        "か",
        "な",
    ]


def test_batch_slices_are_size_bounded_and_preserve_all_rows():
    texts = ["x" * 100_000] * 7 + [None, "y" * 1_000_000] + [""] * 10_000
    slices = list(batches.slice_batches([pa.record_batch({"text": texts})], ["text"]))
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    for batch in slices:
        assert sum(map(len, batches.values(batch["text"])[:-1])) <= batches.SLICE_BYTES


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The bytes are intentionally invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    decoded_df = batches.map_texts(
        invalid_df, lambda texts: {"seen": texts}, "seen string", keep=[]
    )
    assert collect_sorted_rows(decoded_df) == [("a�b",)]


def test_isotonic_fit_pools_adjacent_violators():
    knots, probabilities = fit_isotonic(np.arange(6.0), np.array([0, 1, 0, 0, 1, 1]))
    assert np.interp(np.arange(6), knots, probabilities).tolist() == [
        0,
        1 / 3,
        1 / 3,
        1 / 3,
        1,
        1,
    ]


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.random((8000, 4))
    true_probs = np.where((features[:, 0] > 0.5) & (features[:, 1] < 0.6), 0.85, 0.1)
    labels = (rng.random(8000) < true_probs).astype(int)
    classifier, _ = fit_classifier(features[:5000], labels[:5000])
    assert (
        abs(classifier.probabilities(features[5000:]) - true_probs[5000:]).mean() < 0.04
    )


def test_classifier_is_constant_for_single_class_or_empty_labels():
    features = np.arange(12.0).reshape(6, 2)
    for count, label, expected in [(6, 1, 1), (6, 0, 0), (1, 1, 1), (0, 1, 0)]:
        classifier, _ = fit_classifier(features[:count], np.full(count, label))
        assert classifier.probabilities(features).tolist() == [expected] * 6
