"""Rabin-Karp fingerprints based on polynomial prefix hashes.

A single pass hashes every prefix of a text modulo three primes. Any span's hash can be derived
from two prefix hashes, so spans are compared in constant time and the longest common extension of
any two positions is found by binary search. The collision probability is about 2 ** -96. The bases
are fixed, so the hashes are not secure against adversarial input.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from lakerecon.llm.batches import map_texts
from lakerecon.llm.words import join_texts

# The three largest primes below 2 ** 32, so that a product of two residues fits in 64 bits.
PRIMES = (4294967291, 4294967279, 4294967231)
BASES = (2654435761, 2246822519, 3266489917)

_MODULI = np.array(PRIMES, np.uint64)[:, None]
# This many products of a code point and a residue can be summed without overflowing 64 bits.
_BLOCK_SIZE = 2048
_BLOCKS_PER_BATCH = 16


class PrefixHashes:
    """Prefix hashes of concatenated texts, with each text's offsets in ``starts`` and ``ends``."""

    def __init__(self, texts: Sequence[str]):
        codes, self.starts, self.ends = join_texts(texts, gap=0)
        n_blocks = len(codes) // _BLOCK_SIZE + 1
        self._inverse_within = _compute_base_powers(-1, _BLOCK_SIZE)
        self._inverse_of_block = _compute_base_powers(-_BLOCK_SIZE, n_blocks)
        digits = np.pad(codes + 1, (0, n_blocks * _BLOCK_SIZE - len(codes))).reshape(
            n_blocks, _BLOCK_SIZE
        )
        self._prefixes = np.zeros((len(PRIMES), digits.size + 1), np.uint32)
        offset_powers = _compute_base_powers(1, _BLOCK_SIZE)
        block_powers = _compute_base_powers(_BLOCK_SIZE, n_blocks)
        for row, prime in enumerate(PRIMES):
            _fill_prefix_hashes(
                self._prefixes[row],
                digits,
                prime,
                offset_powers[row],
                block_powers[row],
            )

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of each span, as one residue per prime."""
        sums = (
            _MODULI + self._prefixes[:, starts + lengths] - self._prefixes[:, starts]
        ) % _MODULI
        block, offset = np.divmod(starts, _BLOCK_SIZE)
        inverse_powers = (
            self._inverse_of_block[:, block] * self._inverse_within[:, offset] % _MODULI
        )
        return sums * inverse_powers % _MODULI

    def equal(
        self, starts: np.ndarray, other_starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return whether the spans at ``starts`` and ``other_starts`` have equal hashes."""
        return (
            self.span_hashes(starts, lengths) == self.span_hashes(other_starts, lengths)
        ).all(axis=0)

    def extensions(
        self,
        positions: np.ndarray,
        other_positions: np.ndarray,
        limits: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Return the forward or backward match length at each pair of positions, up to ``limits``."""
        low, high = np.zeros_like(limits), limits
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle * backwards
            is_match = self.equal(positions - shift, other_positions - shift, middle)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle - 1)
        return low

    def fingerprints(self) -> list[str]:
        """Return each text's length and hash residues, encoded as 32 hex digits."""
        lengths = self.ends - self.starts
        parts = zip(lengths.tolist(), *self.span_hashes(self.starts, lengths).tolist())
        return ["".join(f"{number:08x}" for number in numbers) for numbers in parts]


def compute_fingerprints(
    docs: DataFrame, compare_with: Sequence[str] = (), keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``n_chars`` and the ``fingerprint`` of each row's ``text``.

    Each text column ``x`` in ``compare_with`` adds ``x_fingerprint``, ``x_prefix`` and ``x_suffix``
    (lengths of the non-overlapping prefix and suffix it shares with ``text``), and ``x_likeness``
    (their sum divided by the longer text's length). Identical texts have equal fingerprints and a
    likeness of 1. Null is treated as an empty string.
    """

    def fingerprint_batch(*columns: list[str]) -> dict[str, Sequence]:
        hashes = PrefixHashes(list(chain(*columns)))
        starts, ends, fingerprints = (
            np.reshape(flat, (len(columns), -1))
            for flat in (hashes.starts, hashes.ends, hashes.fingerprints())
        )
        lengths = ends - starts
        result = {"n_chars": lengths[0], "fingerprint": fingerprints[0].tolist()}
        for col_idx, name in enumerate(compare_with, 1):
            min_length, max_length = np.sort(lengths[[0, col_idx]], axis=0)
            prefix = hashes.extensions(starts[0], starts[col_idx], min_length)
            suffix = hashes.extensions(
                ends[0], ends[col_idx], min_length - prefix, backwards=True
            )
            result |= {
                f"{name}_fingerprint": fingerprints[col_idx].tolist(),
                f"{name}_prefix": prefix,
                f"{name}_suffix": suffix,
                f"{name}_likeness": np.where(
                    max_length, (prefix + suffix) / np.maximum(max_length, 1), 1
                ),
            }
        return result

    comparison_fields = "".join(
        f", {name}_fingerprint string, {name}_prefix bigint, {name}_suffix bigint"
        f", {name}_likeness double"
        for name in compare_with
    )
    schema = f"n_chars bigint, fingerprint string{comparison_fields}"
    return map_texts(docs, fingerprint_batch, schema, keep, ["text", *compare_with])


def find_longest_common_extensions(
    pairs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Run longest common extension queries on each row's ``text`` and ``other``, hashing them once.

    For each pair of offsets in the arrays ``starts`` and ``other_starts``, ``extensions`` holds the
    number of consecutive matching characters; two spans are equal if this is at least their length.
    Null or out-of-range offsets yield 0, and unpaired offsets are ignored.
    """

    def compute_extensions(
        texts: list[str], other_texts: list[str], *starts: list
    ) -> dict[str, Sequence]:
        hashes = PrefixHashes([*texts, *other_texts])
        queries = [list(zip(left or (), right or ())) for left, right in zip(*starts)]
        counts = [len(row_queries) for row_queries in queries]
        offsets = np.array(
            [-1 if offset is None else offset for offset in chain(*chain(*queries))],
            np.int64,
        )
        offsets = offsets.reshape(-1, 2)
        text_idx = np.repeat(np.arange(len(texts)), counts)[:, None] + [0, len(texts)]
        lengths = (hashes.ends - hashes.starts)[text_idx]
        offsets = np.where(offsets < 0, lengths, np.minimum(offsets, lengths))
        positions = hashes.starts[text_idx] + offsets
        extensions = hashes.extensions(*positions.T, (lengths - offsets).min(axis=1))
        return {"extensions": np.split(extensions, np.cumsum(counts)[:-1])}

    inputs = ["text", "other", "starts", "other_starts"]
    return map_texts(
        pairs, compute_extensions, "extensions array<bigint>", keep, inputs
    )


def _fill_prefix_hashes(
    prefixes: np.ndarray,
    digits: np.ndarray,
    prime: int,
    offset_powers: np.ndarray,
    block_powers: np.ndarray,
) -> None:
    """Compute each block's prefix sums, scale by its base power and add the preceding prefix hash."""

    def mod_prime(numbers: np.ndarray) -> np.ndarray:
        # Division by a constant is vectorised, making this several times faster than using %.
        return numbers - numbers // prime * prime

    for first_block in range(0, len(digits), _BLOCKS_PER_BATCH):
        batch = slice(first_block, first_block + _BLOCKS_PER_BATCH)
        offset = first_block * _BLOCK_SIZE
        sums = (
            mod_prime(np.cumsum(digits[batch] * offset_powers, axis=1))
            * block_powers[batch, None]
        )
        sums += (
            np.cumsum(np.append(prefixes[offset], mod_prime(sums[:-1, -1])))[:, None]
            % prime
        )
        prefixes[offset + 1 : offset + 1 + sums.size] = mod_prime(sums).ravel()


def _compute_base_powers(step: int, count: int) -> np.ndarray:
    """Return ``pow(base, step * i, prime)`` for ``i`` in ``range(count)``, one row per prime."""
    powers = np.ones((len(PRIMES), 1), np.uint64)
    while (n_computed := powers.shape[1]) < count:
        factors = [
            [pow(base, step * n_computed, prime)] for base, prime in zip(BASES, PRIMES)
        ]
        powers = np.hstack([powers, powers * np.array(factors, np.uint64) % _MODULI])
    return powers[:, :count]
