"""Tests for language identification on synthetic languages and held-out sample documents."""

import math
from collections import Counter
from functools import cache
from random import Random

import pytest

from lakerecon.llm import queries
from lakerecon.llm.corpus import read_table
from lakerecon.llm.language import fit_language_model, identify_languages
from lakerecon.llm.words import hash_strings
from tests.llm.support import SYLLABLES, documents, generate_text
from tests.support.results import collect_sorted_rows

TRAINING_DOCS = [
    (n, generate_text(n, 40, lang), lang) for lang in SYLLABLES for n in range(3)
]


@pytest.fixture(scope="module")
def model(spark_at_scale):
    invalid_rows = [(None, None, "no text"), (1, "123", "no word"), (2, "qqq", None)]
    return fit_language_model(documents(spark_at_scale, TRAINING_DOCS + invalid_rows))


def predict_languages(spark, model, texts):
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    return [(lang, score) for _, lang, score in predictions]


def pieces(word, width):
    padded = f" {word} "
    ngrams = [padded[start : start + width] for start in range(len(padded) - width + 1)]
    return ngrams if width else [word]


@cache
def training_counts(width):
    counts = {lang: Counter() for lang in SYLLABLES}
    for _, text, lang in TRAINING_DOCS:
        counts[lang].update(
            ngram
            for word in text.split()
            for ngram in pieces(word, width)
            if ngram != " "
        )
    return counts


def brute_force_language_scores(word):
    """Compute each language's score for one word directly from the definition."""
    for width in (0, 4, 3, 2, 1):
        counts_by_lang = training_counts(width)
        known_ngrams = [
            ngram
            for ngram in pieces(word, width)
            if any(ngram in counts for counts in counts_by_lang.values())
        ]
        if known_ngrams:
            frequency_floor = (
                min(
                    min(counts.values()) / counts.total()
                    for counts in counts_by_lang.values()
                )
                / 10
            )
            likelihoods = {
                lang: math.prod(
                    counts[ngram] / counts.total() or frequency_floor
                    for ngram in known_ngrams
                )
                ** (1 / len(known_ngrams))
                for lang, counts in counts_by_lang.items()
            }
            coverage = len(known_ngrams) / len(pieces(word, width)) * (width or 4) / 4
            return {
                lang: coverage * value / sum(likelihoods.values())
                for lang, value in likelihoods.items()
            }


def test_scores_match_brute_force_at_every_backoff_level(spark, model):
    words = [generate_text(0, 1), "kakikokuta", "xungx", "xxскxxстxx", "xtx", "xrx"]
    for word, (lang, score) in zip(words, predict_languages(spark, model, words)):
        expected = brute_force_language_scores(word)
        assert (lang, score) == (
            max(expected, key=expected.get),
            pytest.approx(expected[lang]),
        )


def test_scores_long_text_without_truncation(spark, model):
    text = (
        f"{generate_text(50, 20_000, 'ru')} {generate_text(50, 60_000, 'sh').upper()}"
    )
    word_counts = Counter(text.lower().split())
    total_coverage = sum(
        count * sum(brute_force_language_scores(word).values())
        for word, count in word_counts.items()
    )
    assert predict_languages(spark, model, [text]) == [
        ("sh", pytest.approx(total_coverage / 80_000, rel=1e-9))
    ]


def test_counts_every_ngram_of_very_long_word(spark):
    word = "".join(Random(1).choices("acé𐐨", weights=[8, 4, 2, 1], k=500_003))
    fitted_model = fit_language_model(documents(spark, [(1, word, "sequence")]))
    for width in (1, 2, 3, 4):
        counts = Counter(pieces(word, width))
        del counts[" "]
        table = fitted_model.frequencies[width]
        actual = table.log_frequency[
            table.hashes.get_indexer(hash_strings(list(counts)))
        ]
        expected = [
            math.log(10 * count / min(counts.values())) for count in counts.values()
        ]
        assert len(table.hashes) == len(counts)
        assert actual.tolist() == pytest.approx(expected, abs=1e-9)
    assert predict_languages(spark, fitted_model, [word[1:]]) == [
        ("sequence", pytest.approx(1, abs=1e-5))
    ]


def test_texts_without_letters_or_in_unknown_script_score_zero(spark, model):
    assert model.languages == ["ka", "ru", "sh"]
    predictions = predict_languages(
        spark, model, [None, "", "12 + 3 😀 ́", "中文 λόγος"]
    )
    assert predictions == [("und", 0.0)] * 3 + [("ka", 0.0)]
    assert predict_languages(spark, model, []) == []


def test_unseen_language_in_known_script_scores_low(spark, model):
    english = "the quick brown fox jumps over the lazy dog " * 50
    (_, unseen_score), (_, known_score) = predict_languages(
        spark, model, [english, generate_text(77, 450, "sh")]
    )
    assert unseen_score < 0.25 < 0.75 < known_score


def test_duplicate_rows_and_null_ids_are_scored_independently(spark, model):
    docs = documents(
        spark,
        [
            (None, generate_text(9, 9), None, None),
            *[(1, generate_text(9, 9, "ru"))] * 2,
        ],
    )
    predictions = identify_languages(docs, model, keep=["doc_id", "score"])
    assert collect_sorted_rows(predictions, "doc_id", "lang_pred") == [
        (None, "ka"),
        (1, "ru"),
        (1, "ru"),
    ]


def test_model_respects_max_entries_and_handles_empty_input(spark):
    small_model = fit_language_model(documents(spark, TRAINING_DOCS), max_entries=150)
    assert sum(len(table.language) for table in small_model.frequencies.values()) <= 150
    assert (
        predict_languages(spark, small_model, [generate_text(7, 30, "sh")])[0][0]
        == "sh"
    )
    assert predict_languages(
        spark, fit_language_model(documents(spark, [])), ["word"]
    ) == [("und", 0.0)]


def test_identifies_languages_of_held_out_sample_documents(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    docs = read_table(spark, input_dir, "documents")
    joined = queries.language_id(spark, input_dir).join(docs, "doc_id")
    pairs = collect_sorted_rows(joined.filter("held_out"), "lang", "lang_pred")
    assert 280 < len(pairs) < 390
    assert sum(lang == predicted for lang, predicted in pairs) >= 0.99 * len(pairs)
