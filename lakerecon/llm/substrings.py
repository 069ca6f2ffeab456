"""Substring deduplication using content-defined chunking with a gear rolling hash.

A chunk ends before the word with the minimum gear hash in any sliding window of 12 words. The hash
covers only the last 16 characters, so an insertion shifts only nearby boundaries, and a passage is
chunked the same way wherever it occurs. Unlike a bit mask, the window minimum bounds the chunk
length without forcing a position-dependent boundary.

Chunks are deduplicated by a 64-bit digest. An isolated match may be a common phrase or, in a very
large corpus, a hash collision, so only long runs of duplicate chunks are removed.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.llm.batches import SOURCE_ROW, records_to_columns, map_texts
from lakerecon.llm.words import WordSpans, map_characters, join_texts, make_span_hasher
from lakerecon.scaling.joins import skew_safe_join
from lakerecon.sources.scratch import materialize

WINDOW_WORDS = 12
_GEAR_BITS = 16
# Up to this many words across a passage's two ends may fall in context-dependent chunks.
_EDGE_WORDS = 2 * WINDOW_WORDS + _GEAR_BITS // 2 - 1


class Chunks(NamedTuple):
    """The chunks of one text. Chunk ``i`` spans ``edges[i]`` to ``edges[i + 1]``."""

    edges: np.ndarray
    words: np.ndarray
    digests: np.ndarray


def chunk_texts(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return one row per chunk with the ``keep`` columns, ``start``, ``digest`` and ``chunk``.

    Concatenating chunks by ``start`` restores the text. Null or empty text yields one empty chunk.
    """

    def chunk_batch(texts: list[str]) -> dict[str, Sequence]:
        records = [
            (row_idx, start, digest, text[start:end])
            for row_idx, (text, (edges, _, digests)) in enumerate(
                zip(texts, split_into_chunks(texts))
            )
            for start, end, digest in zip(
                edges.tolist(), edges[1:].tolist(), digests.tolist()
            )
        ]
        return records_to_columns(records, SOURCE_ROW, "start", "digest", "chunk")

    return map_texts(docs, chunk_batch, "start int, digest bigint, chunk string", keep)


def remove_duplicate_passages(docs: DataFrame, passage_words: int = 50) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, removing passages seen earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same text; the first
    occurrence of every chunk is kept. Every exact duplicate of ``passage_words`` words is removed,
    except for a few words at its ends. Duplicates under ``passage_words - 31`` words are kept.

    ``removed`` lists the removed spans, each with the ``first_doc_id`` containing its longest
    chunk, and ``removed_chars`` is their total length. ``repeated_chars`` also counts first
    occurrences. Null text stays null. Rows that share an id are not deduplicated against each
    other, and a row with a null id is deduplicated only against itself.
    """
    if passage_words <= _EDGE_WORDS:
        raise ValueError(f"passage_words must be above {_EDGE_WORDS}")
    texts = docs.select("doc_id", "text", F.col("text").isNotNull().alias("has_text"))

    def deduplicate_batch(batch: list[str], *columns: list) -> dict[str, Sequence]:
        records = [
            _deduplicate_text(*row, passage_words - _EDGE_WORDS)
            for row in zip(batch, split_into_chunks(batch), *columns)
        ]
        return records_to_columns(
            records, "repeated_chars", "removed_chars", "removed", "text"
        )

    deduplicated = map_texts(
        skew_safe_join(
            texts, materialize(_find_shared_chunks(texts)), ["doc_id"], "left"
        ),
        deduplicate_batch,
        """repeated_chars bigint, removed_chars bigint,
        removed array<struct<start: int, end: int, first_doc_id: bigint>>, text string""",
        keep=["doc_id", "has_text"],
        inputs=["text", "doc_id", "shared", "first_doc_ids"],
    )
    return deduplicated.withColumn(
        "text", F.when(F.col("has_text"), F.col("text"))
    ).drop("has_text")


def compute_gear_hashes(codes: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[character]`` at each position, in four doubling steps."""
    hashes = map_characters(
        codes,
        lambda character: xxhash.xxh32_intdigest(character.encode()) >> 16,
        np.uint16,
    )
    for step in (1, 2, 4, 8):
        hashes[step:] += hashes[:-step] << step
    return hashes


def split_into_chunks(texts: Sequence[str]) -> list[Chunks]:
    """Split each text into content-defined chunks, independently of the rest of the batch."""
    joined = join_texts(texts, gap=_GEAR_BITS)
    words = WordSpans(joined)
    word_idx = np.arange(len(words.starts))
    ranks = (
        compute_gear_hashes(joined.codes)[words.starts - 1].astype(np.int64) << 32
        | word_idx
    )
    window_min = ranks[: max(len(ranks) - WINDOW_WORDS + 1, 0)].copy()
    for offset in range(1, WINDOW_WORDS):
        np.minimum(window_min, ranks[offset : offset + len(window_min)], out=window_min)
    is_boundary = np.zeros(len(ranks) + 1, bool)
    is_boundary[
        window_min[words.fits(word_idx[: len(window_min)], WINDOW_WORDS)] & 0xFFFFFFFF
    ] = True
    is_boundary[words.first] = False

    boundaries = np.flatnonzero(is_boundary)
    boundary_offsets = np.searchsorted(boundaries, words.first)
    starts = np.insert(words.starts[boundaries], boundary_offsets[:-1], joined.starts)
    ends = np.insert(words.starts[boundaries], boundary_offsets[1:], joined.ends)
    word_counts = np.diff(np.insert(boundaries, boundary_offsets, words.first))
    digests = make_span_hasher(joined.codes + 1)(starts, ends).view(np.int64)
    chunk_offsets = boundary_offsets + np.arange(len(boundary_offsets))
    return [
        Chunks(
            np.append(0, ends[low:high] - text_start),
            word_counts[low:high],
            digests[low:high],
        )
        for low, high, text_start in zip(
            chunk_offsets, chunk_offsets[1:], joined.starts
        )
    ]


def _find_shared_chunks(texts: DataFrame) -> DataFrame:
    """Return the sorted digests each document shares with others, and each one's lowest doc id."""
    doc_digests = map_texts(
        texts.filter(F.col("doc_id").isNotNull()),
        lambda batch: {
            "digests": [chunks.digests for chunks in split_into_chunks(batch)]
        },
        "digests array<bigint>",
    )
    exploded = materialize(doc_digests).select(
        "doc_id", F.explode("digests").alias("digest")
    )
    shared_digests = (
        exploded.groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id")
        )
        .filter("first_doc_id < last_doc_id")
    )
    pairs = F.sort_array(F.collect_set(F.struct("digest", "first_doc_id")))
    by_doc = (
        skew_safe_join(exploded, shared_digests, ["digest"])
        .groupBy("doc_id")
        .agg(pairs.alias("pairs"))
    )
    return by_doc.select("doc_id", "pairs.digest", "pairs.first_doc_id").toDF(
        "doc_id", "shared", "first_doc_ids"
    )


def _deduplicate_text(
    text: str,
    chunks: Chunks,
    doc_id: int | None,
    shared_digests: list[int] | None,
    first_doc_ids: list[int] | None,
    min_words: int,
) -> tuple[int, int, list[tuple], str]:
    digests = chunks.digests.tolist()
    first_doc_by_digest = dict(zip(shared_digests or (), first_doc_ids or ()))
    last_idx = {digest: idx for idx, digest in enumerate(digests)}
    if not first_doc_by_digest and len(last_idx) == len(digests):
        return 0, 0, [], text

    first_idx: dict[int, int] = {}
    source_doc_ids = [first_doc_by_digest.get(digest, doc_id) for digest in digests]
    is_later_copy = [
        first_idx.setdefault(digest, idx) < idx or source_doc_id != doc_id
        for idx, (digest, source_doc_id) in enumerate(zip(digests, source_doc_ids))
    ]
    is_repeated = [
        digest in first_doc_by_digest or first_idx[digest] < last_idx[digest]
        for digest in digests
    ]
    edges = chunks.edges.tolist()
    removed = [
        (edges[low], edges[high], source_doc_ids[low + chunks.words[low:high].argmax()])
        for low, high in _find_long_runs(is_later_copy, chunks.words, min_words)
    ]
    bounds = [
        0,
        *(edge for start, end, _ in removed for edge in (start, end)),
        len(text),
    ]
    cleaned = "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
    runs = _find_long_runs(is_repeated, chunks.words, min_words)
    return (
        sum(edges[high] - edges[low] for low, high in runs),
        len(text) - len(cleaned),
        removed,
        cleaned,
    )


def _find_long_runs(
    flags: list[bool], word_counts: np.ndarray, min_words: int
) -> list[list[int]]:
    """Return half-open index ranges for runs of flagged chunks of at least ``min_words`` words."""
    runs = np.flatnonzero(np.diff([False, *flags, False])).reshape(-1, 2)
    word_offsets = np.append(0, np.cumsum(word_counts))
    return runs[
        word_offsets[runs[:, 1]] - word_offsets[runs[:, 0]] >= min_words
    ].tolist()
