"""Split messages into unquoted and quoted text, and hash the passages of both."""

import re
import unicodedata
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import xxhash

_QUOTE_MARKER_PATTERN = re.compile(r"(?:[ \t]{0,3}>)+ ?")
_CODE_FENCE_PATTERN = re.compile(r" {0,3}(?:```|~~~)")
# Email clients that do not prefix quoted lines start the quote with this separator, then headers.
_MESSAGE_SEPARATOR_PATTERN = re.compile(
    r"\s*-{2,} ?(?:Original|Forwarded) Message ?-{2,}", re.IGNORECASE
)
_EMAIL_HEADER_PATTERN = re.compile(r"(?:From|Sent|Date|To|Cc|Subject): ")
# The end of an attribution line ("... wrote:") in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|schrieb[^:]{0,80}|a écrit|escribió)\s?:\s*$"
)
_SENTENCE_END_PATTERN = re.compile(r"[.!?。]+")
_IGNORED_CHARS_PATTERN = re.compile(r"[^\w.!?。\n]+")


class Quote(NamedTuple):
    """Consecutive lines at one quote level. Level 1 is a direct quote, level 2 a nested quote."""

    level: int
    text: str


def split_message(text: str) -> tuple[str, list[Quote]]:
    """Return a message's unquoted text and its quotes. A message without quotes is unchanged.

    Attribution lines are dropped. Inside a fenced code block, ``>`` is treated as literal text.
    """
    lines = _parse_quote_levels(text)
    if not any(level for level, _ in lines):
        return text, []
    content_lines = []
    next_level = 0
    for level, line in reversed(lines):
        if not (next_level > level and _ATTRIBUTION_PATTERN.search(line)):
            content_lines.append((level, line))
        next_level = level if line.strip() else next_level
    blocks = [
        Quote(level, "\n".join(line for _, line in block).strip("\r\n"))
        for level, block in groupby(reversed(content_lines), itemgetter(0))
    ]
    unquoted = "\n".join(
        block.text for block in blocks if not block.level and block.text.strip()
    )
    return unquoted, [block for block in blocks if block.level and block.text.strip()]


def hash_passages(text: str, *, with_lines: bool = False) -> dict[int, int]:
    """Hash the whole text and each sentence, mapping each hash to its normalized passage length.

    Case, whitespace and punctuation are ignored, so rewrapping a quote does not change the hashes.
    ``with_lines`` also hashes each line, since a reply may quote a single line of a list.
    """
    normalized = _IGNORED_CHARS_PATTERN.sub(
        "", "".join(unicodedata.normalize("NFKC", text).casefold().split(" "))
    )
    sentences = _SENTENCE_END_PATTERN.split(normalized.replace("\n", ""))
    lines = _SENTENCE_END_PATTERN.sub("", normalized).split("\n") if with_lines else []
    return {
        xxhash.xxh3_64_intdigest(passage.encode()) >> 1: len(passage)
        for passage in ["".join(sentences), *sentences, *lines]
        if passage
    }


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return ``(quote level, line)`` pairs with the quote markers stripped."""
    lines = []
    base_level, in_code, in_headers = 0, False, False
    for line in text.split("\n"):
        markers = None if in_code else _QUOTE_MARKER_PATTERN.match(line)
        if markers:
            lines.append((base_level + markers[0].count(">"), line[markers.end() :]))
        elif not in_code and _MESSAGE_SEPARATOR_PATTERN.match(line):
            base_level, in_headers = base_level + 1, True
        elif not (in_headers and _EMAIL_HEADER_PATTERN.match(line)):
            in_code = in_code != bool(_CODE_FENCE_PATTERN.match(line))
            in_headers = False
            lines.append((base_level, line))
    return lines
