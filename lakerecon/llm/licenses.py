"""Detect licences by matching passages to templates using Dice similarity over word bigrams.

A passage of ``p`` bigrams that shares ``s`` with a template of ``m`` scores ``2s / (p + m)``,
counting duplicates. To reach a threshold ``t``, both ``s`` and ``p`` must be at least
``mt / (2 - t)`` and ``p`` at most ``m(2 - t) / t``. The lower bound prunes nearly all templates for
a text up front; the upper bound limits the passages to score. Neither causes false negatives.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.llm.batches import map_texts
from lakerecon.llm.license_templates import LicenseTemplate, build_standard_templates
from lakerecon.llm.words import (
    WordSpans,
    combine,
    expand_ranges,
    hash_strings,
    join_texts,
)

# Templates are shipped to every task, so cap their size. The full SPDX list fits in this limit.
MAX_TEMPLATE_CHARS = 10_000_000

# Variants that are equivalent in a licence, mapped to their canonical spelling.
_CANONICAL_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "https": "http",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "noderivs": "noderivatives",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "sublicence": "sublicense",
    "v": "version",
}

_MATCHES_TYPE = "array<struct<license: string, category: string, dice: double, start: int, end: int>>"
_FLOAT_TOLERANCE = 1e-9


class _LicenseMatch(NamedTuple):
    """A bigram range matching a template. ``doubt`` is the negated score, so the best sorts first."""

    doubt: float
    first: int
    template: int
    last: int
    dice: float


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = 0.9,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the licences detected anywhere in each row's ``text``.

    ``matches`` lists non-overlapping passages by descending score (shared bigram count times Dice),
    with ties broken by position and then template order. ``license``, ``category`` and ``dice``
    come from the top match. If nothing matches, including for null and empty texts, they are null
    and ``matches`` is empty. Matching ignores case, punctuation, layout and British spelling
    variants. Templates with fewer than two words never match.
    """
    templates = build_standard_templates() if templates is None else list(templates)
    if sum(len(template.text or "") for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"Templates may hold at most {MAX_TEMPLATE_CHARS} characters")
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    scanner = _LicenseScanner(templates, min_dice)
    matches_df = map_texts(docs_df, scanner.scan, f"matches {_MATCHES_TYPE}", keep)
    top_match = F.get("matches", 0)
    return matches_df.withColumns(
        {name: top_match[name] for name in ("license", "category", "dice")}
    )


class _LicenseScanner:
    """Template matcher backed by an inverted index from bigrams to per-template counts."""

    def __init__(self, templates: list[LicenseTemplate], min_dice: float):
        self.templates = templates
        self.min_dice = min_dice
        words, bigrams = _hash_bigrams([template.text or "" for template in templates])
        positions = np.flatnonzero(words.fits(np.arange(len(bigrams)), 2))
        pairs = np.stack([bigrams[positions].view(np.int64), words.text_no[positions]])
        (posting_bigrams, self.holder), self.repeats = np.unique(
            pairs, axis=1, return_counts=True
        )
        vocabulary, offsets = np.unique(posting_bigrams, return_index=True)
        self.known = pd.Index(vocabulary)
        self.first = np.append(offsets, len(posting_bigrams))
        self.sizes = np.maximum(words.counts - 1, 1)
        self.fewest = np.ceil(
            self.sizes * min_dice / (2 - min_dice) - _FLOAT_TOLERANCE
        ).astype(int)
        self.most = np.floor(
            self.sizes * (2 - min_dice) / min_dice + _FLOAT_TOLERANCE
        ).astype(int)

    def scan(self, texts: list[str]) -> dict[str, list]:
        words, bigrams = _hash_bigrams(texts)
        bigram_ids = self.known.get_indexer(bigrams.view(np.int64))
        positions = np.flatnonzero(bigram_ids >= 0)
        positions = positions[words.fits(positions, 2)]
        positions_by_text = np.split(
            positions, np.searchsorted(positions, words.first[1:-1])
        )

        passages: list[list[_LicenseMatch]] = [[] for _ in texts]
        for (text_idx, template_idx), counts in self._candidates(
            words.text_no[positions], bigram_ids[positions]
        ).items():
            hits = positions_by_text[text_idx][
                np.isin(bigram_ids[positions_by_text[text_idx]], list(counts))
            ]
            template_counts = np.array(
                [counts[bigram_id] for bigram_id in bigram_ids[hits].tolist()]
            )
            passages[text_idx] += self._passages(
                template_idx, hits, bigram_ids[hits], template_counts
            )
        return {
            "matches": [
                self._matches(text_passages, words) for text_passages in passages
            ]
        }

    def _candidates(
        self, text_indices: np.ndarray, bigram_ids: np.ndarray
    ) -> dict[tuple[int, int], dict[int, int]]:
        """Map (text, template) pairs with enough overlap to each shared bigram's template count."""
        unique_keys, text_counts = np.unique(
            text_indices * len(self.known) + bigram_ids, return_counts=True
        )
        text_idx, bigram_id = np.divmod(unique_keys, max(len(self.known), 1))
        key_idx, postings = expand_ranges(
            self.first[bigram_id], self.first[bigram_id + 1] - self.first[bigram_id]
        )
        pair_ids = text_idx[key_idx] * len(self.templates) + self.holder[postings]
        overlap = np.bincount(
            pair_ids, np.minimum(text_counts[key_idx], self.repeats[postings])
        )
        is_candidate = overlap[pair_ids] >= self.fewest[self.holder[postings]]
        hits = np.column_stack(
            [
                text_idx[key_idx],
                self.holder[postings],
                bigram_id[key_idx],
                self.repeats[postings],
            ]
        )
        candidates = defaultdict(dict)
        for text_idx, template_idx, bigram_id, count in hits[is_candidate].tolist():
            candidates[text_idx, template_idx][bigram_id] = count
        return candidates

    def _passages(
        self,
        template_idx: int,
        positions: np.ndarray,
        bigram_ids: np.ndarray,
        template_counts: np.ndarray,
    ) -> Iterator[_LicenseMatch]:
        """Yield the best passage starting at each shared bigram, if it reaches ``min_dice``."""
        # Clip each bigram's count in a passage to its count in the template.
        order = np.argsort(bigram_ids, kind="stable")
        lookback = np.arange(len(positions)) - template_counts[order]
        lag_idx = order[np.maximum(lookback, 0)]
        lag_positions = np.empty(len(positions), np.int64)
        lag_positions[order] = np.where(
            (lookback >= 0) & (bigram_ids[lag_idx] == bigram_ids[order]),
            positions[lag_idx],
            -1,
        )

        window_ends = np.searchsorted(positions, positions + self.most[template_idx])
        for start in np.flatnonzero(
            window_ends - np.arange(len(positions)) >= self.fewest[template_idx]
        ):
            first_position = int(positions[start])
            end_positions = positions[start : window_ends[start]]
            overlap = np.cumsum(
                lag_positions[start : window_ends[start]] < first_position
            )
            dice = (
                2
                * overlap
                / (end_positions - first_position + 1 + self.sizes[template_idx])
            )
            best = dice.argmax()
            if dice[best] >= self.min_dice:
                neg_score = -overlap[best] * dice[best]
                yield _LicenseMatch(
                    neg_score,
                    first_position,
                    template_idx,
                    int(end_positions[best]),
                    dice[best],
                )

    def _matches(self, passages: list[_LicenseMatch], words: WordSpans) -> list[tuple]:
        matches = []
        covered_positions: set[int] = set()
        for passage in sorted(passages):
            positions = range(passage.first, passage.last + 1)
            if covered_positions.isdisjoint(positions):
                covered_positions.update(positions)
                text_offset = words.texts.starts[words.text_no[passage.first]]
                start = words.starts[passage.first]
                end = words.ends[passage.last + 1]
                spdx_id, category, _ = self.templates[passage.template]
                matches.append(
                    (
                        spdx_id,
                        category,
                        passage.dice,
                        start - text_offset,
                        end - text_offset,
                    )
                )
        return matches


def _hash_bigrams(texts: list[str]) -> tuple[WordSpans, np.ndarray]:
    words = WordSpans(join_texts(texts))
    hashes = words.hashes()
    variant_hashes, canonical_hashes = np.split(
        hash_strings([*_CANONICAL_SPELLINGS, *_CANONICAL_SPELLINGS.values()]), 2
    )
    for variant, canonical in zip(variant_hashes, canonical_hashes):
        hashes[hashes == variant] = canonical
    return words, combine(hashes, (0, 1))
