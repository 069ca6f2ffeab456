"""Tests for toxicity scoring. The abusive phrases are synthetic test data."""

from random import Random
from zlib import crc32

import numpy as np
import pandas as pd
import pytest

from lakerecon.llm import queries
from lakerecon.llm.corpus import read_table
from lakerecon.llm.toxicity import fit_toxicity_model, score_toxicity
from lakerecon.llm.toxicity_features import FEATURES, Lexicon, extract_dense_features
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support.results import collect_sorted_rows

LABELED_PHRASES = {
    "you are trash": 1,
    "you stupid idiot": 1,
    "zorblat": 1,
    "take the trash out": 0,
    "thank you": 0,
    "": 0,
    "good morning": 0,
}


def create_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, toxic int")
    )


def score_texts(spark, model, texts):
    return [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(documents(spark, enumerate(texts)), model)
        )
    ]


def features(*texts):
    empty_lexicon = Lexicon(pd.Index([], dtype="int64"), np.zeros(0))
    return [
        dict(zip(FEATURES, row))
        for row in extract_dense_features(list(texts), empty_lexicon)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    phrases = rng.choices(list(LABELED_PHRASES), [1, 1, 1, 3, 3, 3, 3], k=900)
    texts = [
        f"{generate_text(n, rng.randint(5, 80))} {phrase}"
        for n, phrase in enumerate(phrases)
    ]
    labels = [(n, LABELED_PHRASES[phrase]) for n, phrase in enumerate(phrases)]
    edge_case_labels = [(None, 1), (0, None), (1, 7), (5000, 1), (900, 0)]
    docs_df = documents(spark, [*enumerate(texts), (None, "x"), (900, None)])
    return fit_toxicity_model(
        docs_df, create_labels_df(spark, labels + labels[:50] + edge_case_labels)
    )


@pytest.mark.parametrize(
    "word", ["1d10t", "$tupid", "s.t.u.p.i.d", "stuuupid", "id!ot", "LOS3R"]
)
def test_detects_and_counts_obfuscated_insults(word):
    (feature_values,) = features(f"what a {word}!")
    assert feature_values["insults_hits"] == 1
    assert feature_values["disguises"] > 0


def test_features_do_not_leak_across_texts():
    targeted, insult_only, pronoun_only = features(
        "YOU are an idiot!!", "such trash", "you there"
    )
    assert (targeted["second_person_nearness"], targeted["aimed_hits"]) == (1 / 4, 1)
    assert (targeted["capitals"], targeted["exclamations"]) == (3 / 18, 2 / 4)
    assert targeted["insults_density"] == 1 / 4
    assert insult_only["second_person_nearness"] == pronoun_only["insults_hits"] == 0


def test_predefined_learned_and_targeted_insults_increase_score(spark, model):
    texts = [
        f"{generate_text(2000 + n, 40)} {phrase}"
        for n, phrase in enumerate([*LABELED_PHRASES, "z0rblat"])
    ]
    assert [round(score) for score in score_texts(spark, model, texts)] == [
        *LABELED_PHRASES.values(),
        1,
    ]


def test_scores_edge_case_texts(spark, model):
    long_text = generate_text(1, 90_000, "sh")
    suffixes = ["", " you stupid idiot", " you stupid idiot" * 2000]
    null, empty, clean, one_hit, many_hits = score_texts(
        spark, model, [None, "", *(long_text + s for s in suffixes)]
    )
    assert 0 <= null == empty < 0.1
    assert clean < 0.3 < one_hit <= many_hits
    assert 0.7 < many_hits <= 1
    assert score_texts(spark, model, []) == []
    assert (
        score_toxicity(
            documents(spark, [(None, "a"), (1, "a"), (1, "a")]), model
        ).count()
        == 3
    )


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0), ([(0, 0)], 0), ([(0, 0), (0, 1)], 1)]
)
def test_single_class_or_empty_labels_produce_constant_score(spark, marks, expected):
    constant_model = fit_toxicity_model(
        documents(spark, [(0, "some text")]), create_labels_df(spark, marks)
    )
    assert score_texts(spark, constant_model, ["idiot"]) == [expected]


def test_high_precision_and_recall_on_held_out_sample(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    labels_df = read_table(spark, sf_dir, "labels")
    scored_df = queries.toxicity_scores(spark, sf_dir).join(labels_df, "doc_id")
    rows = collect_sorted_rows(scored_df, "doc_id", "held_out", "toxic", "predicted")
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _, _ in rows
    )
    toxic, predicted = np.array([row[2:] for row in rows if row[1]]).T
    assert (toxic & predicted).sum() >= 0.97 * predicted.sum()
    assert (toxic & predicted).sum() >= 0.9 * toxic.sum()
