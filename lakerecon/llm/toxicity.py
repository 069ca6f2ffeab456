"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

Besides fixed word lists, the features use a lexicon learned from the labels, so the model adapts
to the languages and slang of its corpus. Training features use out-of-fold lexicons to prevent
target leakage; the trees would otherwise overfit to words that occur in only one text.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.llm.batches import map_texts
from lakerecon.llm.boosting import Classifier, to_feature_matrix, fit_classifier
from lakerecon.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    NormalizedTexts,
    extract_dense_features,
)
from lakerecon.llm.words import WordSpans, combine, join_texts
from lakerecon.sources.scratch import materialize

_NUM_FOLDS = 10
_MINHASH_NGRAM_SIZE = 5
_MIN_WEIGHT = 0.25
# The squared z-score for a 95% confidence interval.
_Z_SQUARED = 3.84


class ToxicityModel(NamedTuple):
    """The fitted lexicon and classifier used for scoring."""

    lexicon: Lexicon
    classifier: Classifier


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train on the texts in ``docs`` whose ``doc_id`` is labelled 0 or 1 in ``labels.toxic``.

    At most ``max_examples`` labels are sampled by id hash, and at most ``max_terms`` words and
    stems are learned. Null ids and labels are ignored, and conflicting labels resolve to 1. Exact
    duplicates and most near duplicates count once. With no toxic examples, every score is 0.
    """
    examples = materialize(_build_training_examples(docs, labels, max_examples))
    *out_of_fold_lexicons, lexicon = _fit_lexicons(examples, max_terms)

    def featurize_batch(texts: list[str], folds: list[int]) -> dict[str, Sequence]:
        features = np.zeros((len(texts), len(FEATURES)))
        for fold in set(folds):
            indices = np.flatnonzero(np.equal(folds, fold))
            features[indices] = extract_dense_features(
                [texts[idx] for idx in indices], out_of_fold_lexicons[fold]
            )
        return {"features": list(features)}

    key_cols = ["family", "toxic"]
    featurized = map_texts(
        examples, featurize_batch, "features array<double>", key_cols, ["text", "fold"]
    )
    table = featurized.toArrow().sort_by([(name, "ascending") for name in key_cols])
    features = to_feature_matrix(table["features"], len(FEATURES))
    classifier, _ = fit_classifier(features, table["toxic"].to_numpy())
    return ToxicityModel(lexicon, classifier)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and its toxicity probability as ``score``.

    The score depends only on the row's full ``text``. Null and empty texts are scored like a text
    with no matching features.
    """

    def score_batch(texts: list[str]) -> dict[str, Sequence]:
        return {
            "score": model.classifier.probabilities(
                extract_dense_features(texts, model.lexicon)
            )
        }

    return map_texts(docs, score_batch, "score double", keep)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Keep one text per label and near-duplicate cluster (``family``); assign folds by cluster."""
    sample = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return (
        map_texts(labelled, _compute_minhash_keys, "family bigint", ["toxic", "text"])
        .groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", F.pmod(F.xxhash64("family"), F.lit(_NUM_FOLDS)))
    )


def _compute_minhash_keys(texts: list[str]) -> dict[str, Sequence]:
    """Compute one MinHash per text to group near duplicates. Short texts sum their word hashes."""
    words = WordSpans(join_texts(texts))
    hashes = words.hashes()
    ngrams = words.per_text(
        combine(hashes, range(_MINHASH_NGRAM_SIZE)), _MINHASH_NGRAM_SIZE
    )
    minhash_keys = [
        ngram_hashes.min() if len(ngram_hashes) else word_hashes.sum()
        for ngram_hashes, word_hashes in zip(ngrams, words.per_text(hashes))
    ]
    return {"family": np.array(minhash_keys, np.uint64).view(np.int64)}


def _fit_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon fitted on all examples."""
    base_rate = examples.agg(F.avg("toxic")).first()[0] or 0.0
    terms = map_texts(
        examples,
        lambda texts: {"terms": NormalizedTexts(texts).terms()},
        "terms array<bigint>",
        ["toxic", "fold"],
    )
    by_fold = terms.withColumn("term", F.explode("terms")).groupBy("term", "fold")
    counts = by_fold.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))

    def out_of_fold_weight(fold: int) -> Column:
        num_toxic, num_texts = (
            F.sum(F.when(F.col("fold") != fold, F.col(name)))
            for name in ("toxic", "texts")
        )
        lift = F.try_divide(
            _wilson_lower_bound(num_toxic, num_texts) - base_rate, F.lit(1 - base_rate)
        )
        return F.when(lift >= _MIN_WEIGHT, lift).otherwise(0.0)

    max_weight = F.array_max("weights")
    table = (
        counts.groupBy("term")
        .agg(F.array(*map(out_of_fold_weight, range(_NUM_FOLDS + 1))).alias("weights"))
        .where(max_weight > 0)
        .orderBy(max_weight.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    vocabulary = table["term"].to_numpy()
    return [
        Lexicon(pd.Index(vocabulary[weights > 0]), weights[weights > 0])
        for weights in to_feature_matrix(table["weights"], _NUM_FOLDS + 1).T
    ]


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval, which discounts rare terms."""
    margin = F.sqrt(
        _Z_SQUARED * (successes * (trials - successes) / trials + _Z_SQUARED / 4)
    )
    return (successes + _Z_SQUARED / 2 - margin) / (trials + _Z_SQUARED)
