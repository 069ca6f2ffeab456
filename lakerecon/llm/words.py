"""Vectorized word tokenization of text batches into arrays of offsets and 64-bit hashes.

A word is a run of letters, marks and digits, compared in lower case. In scripts that are written
without spaces, each character is a word.
"""

import re
import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15

# Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_PATTERN = re.compile("[฀-໿က-႟ក-៿぀-ヿ㐀-鿿\U00020000-\U0003ffff]")
_MIN_UNSPACED_CODE_POINT = 0x0E00


class JoinedTexts(NamedTuple):
    """Texts as one array of code points, with spaces before, between and after them."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        positions = np.flatnonzero(mask)
        return np.searchsorted(positions, self.ends) - np.searchsorted(
            positions, self.starts
        )


def join_texts(texts: Sequence[str], gap: int = 1) -> JoinedTexts:
    """Concatenate texts, separated and padded by ``gap`` spaces."""
    lengths = np.array([len(text) for text in texts], np.int64)
    ends = np.cumsum(lengths + gap)
    encoded = (" " * gap).join(["", *texts, ""]).encode("utf-32-le")
    return JoinedTexts(np.frombuffer(encoded, np.uint32), ends - lengths, ends)


def map_characters(
    codes: np.ndarray, function: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply ``function`` to every character, calling it only once per distinct character."""
    non_ascii_counts = np.bincount(codes[codes > 127], minlength=128)
    lookup_codes = [*range(128), *np.flatnonzero(non_ascii_counts).tolist()]
    lookup_table = np.zeros(len(non_ascii_counts), dtype)
    lookup_table[lookup_codes] = [function(chr(code)) for code in lookup_codes]
    return lookup_table.take(codes)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    hashes = (hashes ^ hashes >> 30) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ hashes >> 27) * 0x94D049BB133111EB
    return hashes ^ hashes >> 31


def make_span_hasher(
    codes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that hashes spans of ``codes``, given their start and end offsets."""
    size = len(codes)
    powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), size + 1))
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(np.multiply(codes, powers[:-1], out=prefix_sums[1:]), out=prefix_sums[1:])
    inverse_power = pow(_HASH_BASE, -size, 2**64)
    return lambda starts, ends: mix_hashes(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[size - starts]
        * inverse_power
    )


def combine(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Combine the word hashes at ``offsets`` from each position where all offsets are in bounds."""
    count = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(count, np.uint64)
    for offset in offsets:
        combined += hashes[offset : offset + count]
        combined *= _HASH_BASE
    return combined


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(lengths) + lengths)[range_idx],
    )


class WordSpans:
    """Word offsets within joined texts. Text ``i`` has words ``first[i]`` to ``first[i + 1]``.

    ``letters`` holds the lowercased code points, with non-word characters replaced by spaces.
    """

    def __init__(self, texts: JoinedTexts, *, digits: bool = True):
        categories = "LMN" if digits else "LM"

        def normalize_character(character: str) -> int:
            is_word_char = unicodedata.category(character)[0] in categories
            return ord(character.lower()[0]) if is_word_char else SPACE

        self.texts = texts
        self.letters = map_characters(texts.codes, normalize_character, np.uint32)
        in_word = self.letters != SPACE
        is_boundary = ~(in_word[:-1] & in_word[1:])
        if self.letters.max() >= _MIN_UNSPACED_CODE_POINT:
            is_unspaced = map_characters(
                self.letters,
                lambda letter: bool(_UNSPACED_SCRIPT_PATTERN.match(letter)),
                bool,
            )
            is_boundary |= is_unspaced[:-1] | is_unspaced[1:]
        self.starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
        self.ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
        self.first = np.append(
            np.searchsorted(self.starts, texts.starts), len(self.starts)
        )
        self.counts = np.diff(self.first)
        self.text_no = np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return one position-independent hash per word."""
        return make_span_hasher(self.letters)(self.starts, self.ends)

    def strings(self) -> list[str]:
        """Return the words as lowercase strings."""
        adjacent_starts = self.starts[1:][self.starts[1:] == self.ends[:-1]]
        return (
            np.insert(self.letters, adjacent_starts, SPACE)
            .tobytes()
            .decode("utf-32-le")
            .split()
        )

    def per_text(self, values: Sequence, width: int = 1) -> list:
        """Group values by text, given one value per word or per n-gram of ``width`` words."""
        counts = np.maximum(self.counts - width + 1, 0).tolist()
        return [
            values[start : start + count]
            for start, count in zip(self.first.tolist(), counts)
        ]

    def fits(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Return whether the ``width`` words starting at each position are in the same text."""
        return positions + width <= self.first[self.text_no[positions] + 1]


def hash_strings(strings: Sequence[str]) -> np.ndarray:
    """Hash whole strings, matching the hashes of spans with identical characters."""
    joined = join_texts(strings)
    return make_span_hasher(joined.codes)(joined.starts, joined.ends)
