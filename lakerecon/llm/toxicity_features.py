"""Dense toxicity features: lexicon matches, second-person targeting, capitals and obfuscation."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pandas as pd

from lakerecon.llm.words import (
    SPACE,
    JoinedTexts,
    WordSpans,
    map_characters,
    distinct,
    hash_strings,
    join_texts,
    make_span_hasher,
)

# Common English insults, profanity and threats. Other languages are learned from labels.
WORD_LISTS = {
    "insults": """clown coward creep disgusting dumb fool freak idiot idiots imbecile jerk liar
        loser losers moron morons pathetic scum stupid trash ugly useless vermin worthless""",
    "swearing": "asshole bastard bitch bullshit crap damn dick fuck fucking piss prick shit",
    "threats": "choke destroy die hate hurt kill murder punch shoot stab strangle",
}
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """you your yours yourself yourselves u ur du dich dir dein deine euch
    tu toi vous votre tú usted ustedes vosotros"""
# Digits and symbols used as substitutes for letters.
LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi"))

_LETTER_SEPARATORS = ".-_*"
_STEM_LENGTH = 5
_SECOND_PERSON_WINDOW_WORDS = 5
_LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _STAND_IN, _SPACER = (
    1 << bit for bit in range(6)
)

FEATURES = [
    *(f"{name}_{measure}" for name in WORD_LISTS for measure in ("hits", "density")),
    *(
        f"{name}_{measure}"
        for name in ("words", "stems")
        for measure in ("top", "sum", "density")
    ),
    *("second_person_density", "second_person_nearness", "aimed_hits"),
    *("capitals", "punctuation", "exclamations", "disguises", "length"),
]


class Lexicon(NamedTuple):
    """Hashes of learned words and stems, with toxicity weights from 0 to 1."""

    terms: pd.Index
    weights: np.ndarray


class NormalizedTexts:
    """Deobfuscated texts, represented as hashes of words and stems (word prefixes)."""

    def __init__(self, texts: list[str]):
        self.raw = join_texts(texts, gap=2)
        self.kinds = map_characters(self.raw.codes, _classify_character, np.uint8)
        normalized, self.disguises = _deobfuscate(self.raw, self.kinds)
        self.words = words = WordSpans(normalized)
        hash_spans = make_span_hasher(words.letters)
        self.hashes = hash_spans(words.starts, words.ends)
        # Invert the bits so that a short word does not collide with an identical stem.
        self.stems = ~hash_spans(
            words.starts, np.minimum(words.ends, words.starts + _STEM_LENGTH)
        )

    def terms(self) -> list[np.ndarray]:
        """Return the distinct word and stem hashes of each text."""
        pairs = zip(self.words.per_text(self.hashes), self.words.per_text(self.stems))
        return [distinct(np.concatenate(pair)).view(np.int64) for pair in pairs]


def extract_dense_features(texts: list[str], lexicon: Lexicon) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    normalized = NormalizedTexts(texts)
    raw = normalized.raw
    text_idx = normalized.words.text_no
    num_texts = len(texts)
    word_counts = np.maximum(normalized.words.counts, 1)
    features = {
        "length": np.log(word_counts),
        "disguises": normalized.disguises / word_counts,
    }

    *matches, second_person = _find_word_positions(
        normalized.hashes, [*WORD_LISTS.values(), SECOND_PERSON_PRONOUNS]
    )
    for name, positions in zip(WORD_LISTS, matches):
        features[f"{name}_hits"] = np.bincount(text_idx[positions], minlength=num_texts)
        features[f"{name}_density"] = features[f"{name}_hits"] / word_counts

    for name, hashes in (("words", normalized.hashes), ("stems", normalized.stems)):
        term_idx = lexicon.terms.get_indexer(hashes.view(np.int64))
        positions = np.flatnonzero(term_idx >= 0)
        matches.append(positions)
        weights = lexicon.weights[term_idx[positions]]
        _, unique_idx = np.unique(
            term_idx[positions] * num_texts + text_idx[positions], return_index=True
        )
        features[f"{name}_top"] = _max_per_text(text_idx[positions], weights, num_texts)
        features[f"{name}_sum"] = np.bincount(
            text_idx[positions[unique_idx]], weights[unique_idx], num_texts
        )
        features[f"{name}_density"] = (
            np.bincount(text_idx[positions], weights, num_texts) / word_counts
        )

    toxic_positions = distinct(np.concatenate(matches))
    distance = _distance_to_nearest(toxic_positions, second_person, text_idx)
    char_counts = np.maximum(raw.ends - raw.starts, 1)
    features |= {
        "second_person_density": np.bincount(
            text_idx[second_person], minlength=num_texts
        )
        / word_counts,
        "second_person_nearness": _max_per_text(
            text_idx[toxic_positions], 1 / (1 + distance), num_texts
        ),
        "aimed_hits": np.bincount(
            text_idx[toxic_positions],
            distance <= _SECOND_PERSON_WINDOW_WORDS,
            num_texts,
        ),
        "capitals": raw.count(normalized.kinds & _CAPITAL > 0) / char_counts,
        "punctuation": raw.count(normalized.kinds & _PUNCTUATION > 0) / char_counts,
        "exclamations": raw.count(raw.codes == ord("!")) / word_counts,
    }
    return np.column_stack([features[name] for name in FEATURES])


def _classify_character(character: str) -> int:
    return (
        _LETTER * character.isalpha()
        + _CAPITAL * character.isupper()
        + _DIGIT * character.isdigit()
        + _PUNCTUATION * (unicodedata.category(character)[0] in "PS")
        + _STAND_IN * (character in LEETSPEAK_MAP)
        + _SPACER * (character in _LETTER_SEPARATORS)
    )


def _deobfuscate(
    raw: JoinedTexts, char_flags: np.ndarray
) -> tuple[JoinedTexts, np.ndarray]:
    """Normalize obfuscations like ``f00l``, ``d.u.m.b`` and ``duuumb``, and count them per text."""
    is_letter = char_flags & _LETTER > 0
    is_digit = char_flags & _DIGIT > 0
    after_letter = np.roll(is_letter, 1)
    before_letter = np.roll(is_letter, -1)
    is_leetspeak = (char_flags & _STAND_IN > 0) & (
        before_letter | after_letter & is_digit
    )

    is_isolated = is_letter & ~after_letter & ~before_letter
    is_separator = (
        (char_flags & _SPACER > 0) & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    )
    is_censored = (
        (raw.codes == ord("*")) & before_letter & (np.roll(raw.codes, 1) != SPACE)
    )
    is_repeat = is_letter & (raw.codes == np.roll(raw.codes, 1))
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))

    codes = raw.codes.copy()
    codes[is_leetspeak] = [
        ord(LEETSPEAK_MAP[chr(code)]) for code in codes[is_leetspeak].tolist()
    ]
    drop_idx = np.flatnonzero(is_separator | is_elongated)
    starts, ends = (
        offsets - np.searchsorted(drop_idx, offsets)
        for offsets in (raw.starts, raw.ends)
    )
    normalized = JoinedTexts(np.delete(codes, drop_idx), starts, ends)
    return normalized, raw.count(
        is_leetspeak | is_separator | is_censored | is_elongated
    )


def _find_word_positions(hashes: np.ndarray, word_lists: list[str]) -> list[np.ndarray]:
    """Return the matching positions in ``hashes`` for each word list."""
    tokenized = [words.split() for words in word_lists]
    list_idx = np.repeat(np.arange(len(tokenized)), [len(words) for words in tokenized])
    term_idx = pd.Index(
        hash_strings([word for words in tokenized for word in words])
    ).get_indexer(hashes)
    positions = np.flatnonzero(term_idx >= 0)
    return [
        positions[list_idx[term_idx[positions]] == idx] for idx in range(len(tokenized))
    ]


def _max_per_text(
    text_idx: np.ndarray, values: np.ndarray, num_texts: int
) -> np.ndarray:
    maxima = np.zeros(num_texts)
    np.maximum.at(maxima, text_idx, values)
    return maxima


def _distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Return each position's word distance to the nearest target in its text, or inf if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    next_idx = np.searchsorted(targets, positions)
    neighbours = targets.take(np.stack([next_idx - 1, next_idx]), mode="clip")
    return np.where(
        text_idx[neighbours] == text_idx[positions], abs(neighbours - positions), np.inf
    ).min(axis=0)
