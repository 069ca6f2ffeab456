"""Language identification by word frequencies, backing off to character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean log frequency of its longest known character n-grams.
See Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification"
(VarDial 2016).
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.llm.batches import map_slices, map_texts, values
from lakerecon.llm.words import (
    WordSpans,
    expand_ranges,
    hash_strings,
    join_texts,
    make_span_hasher,
)
from lakerecon.scaling.ordered import number_rows
from lakerecon.sources.scratch import materialize

UNDETERMINED = "und"

_WHOLE_WORD_WIDTH = 0
_MAX_BUFFERED_WORDS = 500_000
_SEGMENT_CHARS = 32
# An entry unseen in a language gets this fraction of the lowest frequency across all languages.
_UNSEEN_DISCOUNT = 0.1


class FrequencyTable(NamedTuple):
    """Log frequencies for one n-gram width. Entries for hash ``i`` are at ``first[i]:first[i + 1]``."""

    hashes: pd.Index
    first: np.ndarray
    language: np.ndarray
    log_frequency: np.ndarray


class LanguageModel(NamedTuple):
    """Sorted language names and frequency tables keyed by n-gram width (0 for whole words)."""

    languages: list[str]
    frequencies: dict[int, FrequencyTable]


def fit_language_model(
    docs: DataFrame, max_ngram_width: int = 4, max_entries: int = 1_000_000
) -> LanguageModel:
    """Fit a model on the most frequent words and n-grams in rows with a non-null ``lang``.

    ``max_entries`` caps the model size regardless of corpus size, and is split evenly across
    languages and widths. Entries are stored as hashes, so memory use is independent of word length.
    Rows are not deduplicated. Languages with no words are omitted.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    partial_counts = map_slices(
        labelled, _count_words, "lang string, word string, seen bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("lang", "word").agg(F.sum("seen").alias("seen"))
    )

    n_tables = word_counts.select("lang").distinct().count() * (max_ngram_width + 1)
    if n_tables > max_entries:
        raise ValueError(f"There are too many languages for {max_entries} entries")
    entries = map_texts(
        _add_ngram_counts(word_counts, max_ngram_width).withColumn(
            "rarity", -F.col("seen")
        ),
        lambda strings: {"hash": hash_strings(strings).view(np.int64)},
        "hash bigint",
        keep=["lang", "width", "seen", "rarity"],
        inputs=["entry"],
    )
    ranked = number_rows(entries, ["lang", "width"], ["rarity", "hash"], "rank")
    top_entries = ranked.where(F.col("rank") * n_tables <= max_entries).drop(
        "rarity", "rank"
    )

    table = top_entries.toArrow().to_pandas()
    table["language"], languages = pd.factorize(table["lang"], sort=True)
    by_width = {
        width: _build_frequency_table(rows) for width, rows in table.groupby("width")
    }
    return LanguageModel(list(languages), by_width)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``lang_pred`` and ``score`` for each row, using its full ``text``.

    The score is the predicted language's posterior probability times the mean vocabulary coverage
    per word. Coverage is 1 for a known word. Otherwise it is the fraction of known n-grams at the
    backoff width, scaled by that width over the maximum width. Gibberish and unseen languages thus
    score low even in a known script. Ties go to the language that sorts first. Null texts and texts
    without letters get ``und`` with score 0, as do all texts if the model has no languages.
    """
    return map_texts(
        docs,
        lambda texts: _predict(model, texts),
        "lang_pred string, score double",
        keep,
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts per task, flushing when too many distinct words are buffered."""
    counters: dict[str, Counter] = defaultdict(Counter)

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counters:
            lang, counts = counters.popitem()
            if counts:
                columns = [[lang] * len(counts), list(counts), list(counts.values())]
                yield pa.record_batch(columns, names=["lang", "word", "seen"])

    for batch in batches:
        words = WordSpans(join_texts(values(batch["text"])), digits=False)
        for lang, tokens in zip(values(batch["lang"]), words.per_text(words.strings())):
            counters[lang].update(tokens)
        if sum(map(len, counters.values())) > _MAX_BUFFERED_WORDS:
            yield from flush_counts()
    yield from flush_counts()


def _add_ngram_counts(word_counts: DataFrame, max_width: int) -> DataFrame:
    """Union word counts with the n-gram counts derived from them. Spaces mark word boundaries.

    The cost of a substring is linear in its offset, so words are first split into segments. Each
    segment overlaps the next enough to complete the n-grams that start in it.
    """
    padded = F.format_string(" %s ", "word")
    width = F.col("width")
    length = F.length("segment")
    segment_pattern = (
        f"(?=(.{{1,{_SEGMENT_CHARS + max_width - 1}}})).{{1,{_SEGMENT_CHARS}}}"
    )
    last_start = F.least(F.lit(_SEGMENT_CHARS), length - width + 1)
    ngram_counts = (
        word_counts.withColumn(
            "segment", F.explode(F.regexp_extract_all(padded, F.lit(segment_pattern)))
        )
        .withColumn(
            "width", F.explode(F.sequence(F.lit(1), F.least(F.lit(max_width), length)))
        )
        .withColumn("at", F.explode(F.sequence(F.lit(1), last_start)))
        .groupBy("lang", "width", F.substring("segment", "at", width).alias("entry"))
        .agg(F.sum("seen").alias("seen"))
        .where(F.col("entry") != " ")
    )
    return ngram_counts.union(
        word_counts.select("lang", F.lit(_WHOLE_WORD_WIDTH), "word", "seen")
    )


def _build_frequency_table(entries: pd.DataFrame) -> FrequencyTable:
    """Index entries by hash, shifting log frequencies so that an unseen entry scores 0."""
    frequency = entries["seen"] / entries.groupby("language")["seen"].transform("sum")
    sorted_entries = entries.assign(
        hash=entries["hash"].to_numpy().view(np.uint64),
        log_frequency=np.log(frequency / (frequency.min() * _UNSEEN_DISCOUNT)),
    ).sort_values(["hash", "language"])
    hashes, offsets = np.unique(sorted_entries["hash"], return_index=True)
    return FrequencyTable(
        pd.Index(hashes),
        np.append(offsets, len(sorted_entries)),
        sorted_entries["language"].to_numpy(),
        sorted_entries["log_frequency"].to_numpy(),
    )


def _predict(model: LanguageModel, texts: list[str]) -> dict[str, Sequence]:
    if not model.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    words = WordSpans(join_texts(texts), digits=False)
    log_likelihoods, total_coverage = _compute_log_likelihoods(model, words)
    posterior = 1 / np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    ).sum(axis=1)
    mean_coverage = total_coverage / np.maximum(words.counts, 1)
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
    predictions = np.array(model.languages, object)[log_likelihoods.argmax(axis=1)]
    return {
        "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
        "score": posterior * mean_coverage * has_letter,
    }


def _compute_log_likelihoods(
    model: LanguageModel, words: WordSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log-likelihood per language and the summed vocabulary coverage of its words."""
    hash_spans = make_span_hasher(words.letters)
    totals = np.zeros((len(words.counts), len(model.languages)))
    coverage = np.zeros(len(words.starts))
    max_width = max(model.frequencies)
    pending = np.arange(len(words.starts))
    for width in sorted(
        model.frequencies, key=lambda width: (width != _WHOLE_WORD_WIDTH, -width)
    ):
        table = model.frequencies[width]
        word_idx, starts, ends = _get_backoff_spans(
            words.starts[pending], words.ends[pending], width
        )
        hash_idx = table.hashes.get_indexer(hash_spans(starts, ends))
        n_spans = np.maximum(np.bincount(word_idx, minlength=len(pending)), 1)
        word_idx = word_idx[hash_idx >= 0]
        hash_idx = hash_idx[hash_idx >= 0]
        n_matches = np.bincount(word_idx, minlength=len(pending))
        weight = 1 if width == _WHOLE_WORD_WIDTH else width / max_width
        coverage[pending] = weight * n_matches / n_spans

        span_idx, entry_idx = expand_ranges(
            table.first[hash_idx], table.first[hash_idx + 1] - table.first[hash_idx]
        )
        flat_idx = (
            words.text_no[pending[word_idx]][span_idx] * totals.shape[1]
            + table.language[entry_idx]
        )
        scores = table.log_frequency[entry_idx] / n_matches[word_idx][span_idx]
        totals += np.bincount(flat_idx, scores, totals.size).reshape(totals.shape)
        pending = pending[n_matches == 0]
    return totals, np.bincount(words.text_no, coverage, len(totals))


def _get_backoff_spans(
    starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the word index, start and end of each span to look up at one backoff step."""
    if width == _WHOLE_WORD_WIDTH:
        return np.arange(len(starts)), starts, ends
    word_idx, ngram_starts = expand_ranges(
        starts - 1, np.maximum(ends - starts + 3 - width, 0)
    )
    return word_idx, ngram_starts, ngram_starts + width
