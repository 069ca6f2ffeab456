"""MinHash LSH banding and exact Jaccard similarity for sets of word n-grams."""

import math
from collections.abc import Sequence

import numpy as np
import xxhash

from lakerecon.llm.words import WordSpans, combine, distinct, join_texts, mix_hashes

_NGRAMS_PER_BATCH = 256
_COLUMNS_PER_BATCH = 4096


def choose_banding(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the number of bands and rows per band that minimize false positive candidates.

    A pair with similarity ``s`` collides in at least one band with probability
    ``1 - (1 - s ** rows_per_band) ** num_bands``. Choose the largest ``rows_per_band`` for which
    this reaches ``recall`` at ``threshold`` using at most ``max_hashes`` hashes.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1], and the recall in (0, 1)")
    best = None
    for rows_per_band in range(1, max_hashes + 1):
        collision_prob = threshold**rows_per_band
        min_bands = (
            math.log1p(-recall) / math.log1p(-collision_prob)
            if collision_prob < recall
            else 1
        )
        if math.ceil(min_bands) * rows_per_band > max_hashes:
            break
        best = math.ceil(min_bands), rows_per_band
    if best is None:
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )
    return best


def build_ngram_sets(texts: Sequence[str], ngram_size: int) -> list[np.ndarray]:
    """Return the distinct n-grams of each full text as sorted 64-bit hashes.

    Sets are never empty: a text with fewer than ``ngram_size`` words yields a single n-gram of all
    its words, and a text with no words yields a hash of the raw string.
    """
    words = WordSpans(join_texts(texts))
    hashes = words.hashes()
    ngram_sets = []
    for text, word_hashes, ngrams in zip(
        texts,
        words.per_text(hashes),
        words.per_text(combine(hashes, range(ngram_size)), ngram_size),
    ):
        if len(ngrams):
            ngram_sets.append(distinct(ngrams))
        elif len(word_hashes):
            ngram_sets.append(combine(word_hashes, range(len(word_hashes))))
        else:
            ngram_sets.append(
                np.array([xxhash.xxh3_64_intdigest(text.encode())], np.uint64)
            )
    return ngram_sets


def compute_band_hashes(
    ngram_sets: Sequence[np.ndarray], num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return one hash per LSH band for each set. Different bands collide only by chance."""
    multipliers = (
        mix_hashes(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)) | 1
    )
    permutations = multipliers.astype(np.uint32)
    signatures = np.full(
        (len(ngram_sets), num_bands * rows_per_band), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, ngrams in zip(signatures, ngram_sets):
        hashes32 = (ngrams >> 32).astype(np.uint32)[:, None]
        for offset in range(0, len(hashes32), _NGRAMS_PER_BATCH):
            permuted = hashes32[offset : offset + _NGRAMS_PER_BATCH] * permutations
            np.minimum(signature, permuted.min(axis=0), out=signature)
    return mix_hashes(
        (signatures * multipliers).reshape(-1, num_bands, rows_per_band).sum(axis=2)
    ).view(np.int64)


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the exact Jaccard similarity of two sets."""
    union_size = len(distinct(np.concatenate([left, right])))
    return (len(left) + len(right) - union_size) / union_size


def jaccard_matrix(
    ngram_sets: Sequence[np.ndarray], row_idx: np.ndarray, col_idx: np.ndarray
) -> np.ndarray:
    """Return exact pairwise Jaccard similarities between the sets at ``row_idx`` and ``col_idx``.

    Intersection sizes are a product of incidence matrices over the n-grams found in multiple sets.
    """
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    ngrams = np.concatenate(ngram_sets)
    order = np.argsort(ngrams, kind="stable")
    is_duplicate = np.append(False, np.diff(ngrams[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = np.repeat(np.arange(len(ngram_sets)), sizes)[order[is_shared]]
    ngram_ids = np.cumsum(~is_duplicate[is_shared]) - 1

    intersections = np.zeros((len(row_idx), len(col_idx)))
    for offset in range(0, ngram_ids.max(initial=-1) + 1, _COLUMNS_PER_BATCH):
        batch = slice(
            *np.searchsorted(ngram_ids, [offset, offset + _COLUMNS_PER_BATCH])
        )
        incidence = np.zeros(
            (len(ngram_sets), ngram_ids[batch][-1] - offset + 1), np.float32
        )
        incidence[set_ids[batch], ngram_ids[batch] - offset] = 1
        intersections += incidence[row_idx] @ incidence[col_idx].T
    return intersections / (sizes[row_idx, None] + sizes[col_idx] - intersections)
