"""Detect benchmark items in training texts, even when some words have been substituted.

A text overlaps an item where at least 12 of 15 aligned words match. A *spaced seed* hashes the
words at a mask's 1 positions and ignores the rest. Texts and items are joined on their seeds, and
each hit is then verified word by word. The masks are lossless: for any three mismatches in fifteen
words, at least one mask can be placed to avoid all three. See Kucherov et al., "Multiseed
Lossless Filtration" (2005).

A size-bounded Bloom filter of benchmark seeds prunes non-matching seeds before the shuffle. It is
only an optimisation: the join and verification determine the result, whatever the benchmark size.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.llm.batches import SOURCE_ROW, records_to_columns, map_texts
from lakerecon.llm.bloom import BloomFilter, probe_bloom_filter
from lakerecon.llm.corpus import DOCUMENT_COLUMNS
from lakerecon.llm.words import WordSpans, combine, join_texts
from lakerecon.scaling.joins import skew_safe_join, not_matching
from lakerecon.scaling.keyed import union_by_name
from lakerecon.sources.scratch import materialize

SEED_MASKS = ("1111111", "111011011", "1111001101", "11001010111", "1101010000111")
WINDOW_WORDS = 15
MIN_MATCHING_WORDS = 12

_MASK_OFFSETS = [
    [offset for offset, bit in enumerate(mask) if bit == "1"] for mask in SEED_MASKS
]
# Hits in the same chunk of this many words are grouped into one row with their surrounding words.
_EXCERPT_WORDS = 64
# Almost no corpus seeds match an item, so even a low false positive rate yields many false hits.
_FILTER_BITS_PER_SEED = 256

_SEEDS_SCHEMA = "seeds array<bigint>, seeds_at array<int>"
_INT_ARRAY_TYPE = "array<int>"


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find every span where a text overlaps an item of ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, the ``start`` and ``end`` offsets in the text, and the counts
    ``matched_words`` and ``item_words``. Case and punctuation are ignored. Items of 7 to 12 words
    must match in full; shorter, empty or null items are insufficient evidence and never match.
    Items with identical words are deduplicated to the smallest id, and documents are deduplicated
    by id and text.
    """
    return (
        _compute_overlaps(docs, benchmark)
        .select("document.doc_id", "*")
        .drop("document")
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and an overlap summary for each row.

    ``item_ids`` lists the matched items, and ``matched_words`` is the total across all overlaps.
    Null and empty texts are never flagged.
    """
    summaries = (
        _compute_overlaps(docs, benchmark)
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("item_id")), F.sum("matched_words"))
        .toDF("document", "item_ids", "matched_words")
    )
    return skew_safe_join(
        _add_document_key(docs), summaries, ["document"], "left"
    ).select(
        "document.doc_id",
        F.col("matched_words").isNotNull().alias("contaminated"),
        F.zeroifnull("matched_words").alias("matched_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] = DOCUMENT_COLUMNS
) -> DataFrame:
    """Return the ``keep`` columns of rows whose own text has no benchmark overlap.

    A Bloom filter lets clean rows bypass the join and avoid the shuffle.
    """
    contaminated = materialize(
        _compute_overlaps(docs, benchmark).select("document").distinct()
    )
    rows = _add_document_key(docs, F.struct(*keep).alias("row"))
    key_hash = F.xxhash64("document")
    candidates, clean = BloomFilter(contaminated, key_hash).split(rows, key_hash)
    return union_by_name(
        clean, not_matching(candidates, contaminated, ["document"])
    ).select("row.*")


def _add_document_key(docs: DataFrame, *columns) -> DataFrame:
    """Select ``columns`` with a composite key that distinguishes texts with null or duplicate ids."""
    key = F.struct("doc_id", F.xxhash64("text").alias("content"))
    return docs.select(key.alias("document"), *columns)


def _compute_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    items = materialize(_index_benchmark_items(benchmark))
    item_seeds = items.select("item", F.inline(F.arrays_zip("seeds", "seeds_at")))
    item_seeds = item_seeds.toDF("item", "seed", "item_at")
    seed_filter = BloomFilter(item_seeds, F.col("seed"), _FILTER_BITS_PER_SEED)
    excerpts = materialize(
        _extract_candidate_excerpts(
            _add_document_key(docs, "text"), seed_filter.as_array()
        )
    )
    text_seeds = excerpts.select("excerpt", F.inline(F.arrays_zip("seeds", "seeds_at")))

    # Hits from the same alignment share a shift, so deduplicate to verify each alignment once.
    alignments = (
        skew_safe_join(text_seeds.toDF("excerpt", "seed", "at"), item_seeds, ["seed"])
        .select("excerpt", "item", (F.col("item_at") - F.col("at")).alias("shift"))
        .distinct()
    )
    item_offset = F.greatest("shift", F.lit(0))
    aligned_items = skew_safe_join(
        alignments, items.select("item", "item_id", "words"), ["item"]
    ).select(
        *("excerpt", "item", "item_id", "shift"),
        F.size("words").alias("item_words"),
        F.slice("words", item_offset + 1, _EXCERPT_WORDS + 2 * WINDOW_WORDS).alias(
            "facing"
        ),
    )
    verified = map_texts(
        skew_safe_join(aligned_items, excerpts.drop("seeds", "seeds_at"), ["excerpt"]),
        _verify,
        f"start int, end int, agreeing {_INT_ARRAY_TYPE}",
        keep=["document", "item", "item_id", "item_words", "first_word", "shift"],
        inputs=["words", "facing", "shift", "item_words", "starts", "ends"],
    )
    alignment_start = (F.col("first_word") - F.col("shift")).alias("place")
    return (
        verified.groupBy("document", "item", "item_id", "item_words", alignment_start)
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.size(F.array_distinct(F.flatten(F.collect_list("agreeing")))).alias(
                "matched_words"
            ),
        )
        .select("document", "item_id", "start", "end", "matched_words", "item_words")
    )


def _compute_seeds(
    words: WordSpans, hashes: np.ndarray, bloom_array: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return seeds and positions for all masks in position order, optionally Bloom-filtered."""
    seeds, positions = [], []
    for offsets in _MASK_OFFSETS:
        mask_seeds = combine(hashes, offsets)
        starts = (
            np.arange(len(mask_seeds))
            if bloom_array is None
            else probe_bloom_filter(mask_seeds, bloom_array)
        )
        starts = starts[words.fits(starts, offsets[-1] + 1)]
        seeds.append(mask_seeds[starts])
        positions.append(starts)
    order = np.argsort(np.concatenate(positions), kind="stable")
    return np.concatenate(seeds)[order].view(np.int64), np.concatenate(positions)[order]


def _index_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Compute each item's seeds, deduplicate by word sequence and assign a surrogate key."""

    def index_batch(texts: list[str]) -> dict[str, Sequence]:
        words = WordSpans(join_texts(texts))
        hashes = words.hashes()
        seeds, positions = _compute_seeds(words, hashes)
        split_indices = np.searchsorted(positions, words.first[1:-1])
        return {
            "words": words.per_text(hashes.view(np.int64)),
            "seeds": np.split(seeds, split_indices),
            "seeds_at": np.split(
                (positions - words.first[words.text_no[positions]]).astype(np.int32),
                split_indices,
            ),
        }

    indexed = map_texts(
        benchmark, index_batch, f"words array<bigint>, {_SEEDS_SCHEMA}", ["item_id"]
    )
    unique_items = indexed.groupBy("words", "seeds", "seeds_at").agg(
        F.min("item_id").alias("item_id")
    )
    return unique_items.withColumn("item", F.monotonically_increasing_id())


def _extract_candidate_excerpts(docs: DataFrame, bloom_array: np.ndarray) -> DataFrame:
    """Extract chunks where a seed passes the Bloom filter, with a window of context on each side."""
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(bloom_array)
    column_names = (
        SOURCE_ROW,
        "first_word",
        "words",
        "starts",
        "ends",
        "seeds",
        "seeds_at",
    )

    def extract_batch(texts: list[str]) -> dict[str, Sequence]:
        words = WordSpans(join_texts(texts))
        hashes = words.hashes()
        seeds, positions = _compute_seeds(words, hashes, bloom_broadcast.value)
        chunk_starts = (
            positions
            - (positions - words.first[words.text_no[positions]]) % _EXCERPT_WORDS
        )
        records = []
        for chunk_start, first_hit, n_hits in zip(
            *np.unique(chunk_starts, return_index=True, return_counts=True)
        ):
            row, hits = words.text_no[chunk_start], slice(first_hit, first_hit + n_hits)
            start = max(chunk_start - WINDOW_WORDS, words.first[row])
            excerpt = slice(
                start,
                min(chunk_start + _EXCERPT_WORDS + WINDOW_WORDS, words.first[row + 1]),
            )
            offsets = [
                bounds[excerpt] - words.texts.starts[row]
                for bounds in (words.starts, words.ends)
            ]
            word_hashes = hashes[excerpt].view(np.int64)
            records.append(
                (
                    row,
                    start - words.first[row],
                    word_hashes,
                    *offsets,
                    seeds[hits],
                    positions[hits] - start,
                )
            )
        return records_to_columns(records, *column_names)

    schema = f"first_word int, words array<bigint>, starts {_INT_ARRAY_TYPE}, ends {_INT_ARRAY_TYPE}, {_SEEDS_SCHEMA}"
    excerpts = map_texts(docs, extract_batch, schema, ["document"])
    return excerpts.withColumn("excerpt", F.monotonically_increasing_id())


def _verify(*columns: list) -> dict[str, Sequence]:
    """Return each alignment's matching word positions in windows that meet the match threshold."""
    window = np.ones(WINDOW_WORDS, np.int64)
    records = []
    for row, (words, aligned_words, shift, item_words, starts, ends) in enumerate(
        zip(*columns)
    ):
        offset = max(-shift, 0)
        is_match = np.array(
            [
                doc_word == item_word
                for doc_word, item_word in zip(words[offset:], aligned_words)
            ]
        )
        meets_threshold = np.convolve(is_match, window) >= min(
            MIN_MATCHING_WORDS, item_words
        )
        positions = offset + np.flatnonzero(
            is_match & (np.convolve(meets_threshold, window, "valid") > 0)
        )
        if len(positions):
            records.append(
                (
                    row,
                    starts[positions[0]],
                    ends[positions[-1]],
                    (positions + shift).tolist(),
                )
            )
    return records_to_columns(records, SOURCE_ROW, "start", "end", "agreeing")
