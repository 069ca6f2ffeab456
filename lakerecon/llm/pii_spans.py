"""PII span detection: rule-based matches, plus candidate spans for a classifier to score.

No pattern matches across lines, and each runs in linear time on any input.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

RULE_BASED_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A character range in a text, labelled with its PII kind."""

    kind: str
    start: int
    end: int


class CandidateGenerator(NamedTuple):
    """A permissive regex, context cue words and a strict format validator for one PII kind.

    The candidate is the named group ``value`` if it matched, otherwise the whole match.
    """

    pattern: re.Pattern
    cues: str
    well_formed: Callable[[str], object]


def extract_digits(value: str) -> str:
    """Strip all characters except ASCII digits."""
    return re.sub("[^0-9]+", "", value)


def passes_luhn(value: str) -> bool:
    """Return whether the value has 12 to 19 digits and a valid Luhn checksum."""
    digits = extract_digits(value)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the IBAN is valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


_NUMBER_RULES = {
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ipv4),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), passes_luhn),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_EMAIL_LOCAL_PART_PATTERN = re.compile(r"[A-Za-z0-9._%+-]*")

CANDIDATE_GENERATORS = {
    # An email address obfuscated with "at", "dot" or extra spaces.
    "mailbox": CandidateGenerator(
        re.compile(
            r"(?i)(?<![\w.+-])[\w.+-]{1,64}(?: ?[\[({]at[\])}] ?| at | @ )"
            r"[\w-]{1,63}(?:(?: ?[\[({]dot[\])}] ?| dot |\.)[a-z][\w-]{1,62}){1,4}"
        ),
        "email mail contact write reach",
        re.compile(
            r"(?i)[\[({](?:at|dot)[\])}]|@| dot (?:com|org|net|edu|gov|de|fr|es)$"
        ).search,
    ),
    # An IPv6 address.
    "host": CandidateGenerator(
        re.compile(
            r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}\b"
        ),
        "ip ipv6 host client address",
        _is_ipv6,
    ),
    # A card number that the rule misses because it is adjacent to other digits.
    "pan": CandidateGenerator(
        re.compile(
            r"\b(?=(?P<value>[0-9]{13,19}|[0-9]{4}([ .-])(?:[0-9]{4}\2){2}[0-9]{4})\b)"
        ),
        "card visa mastercard amex credit debit",
        lambda value: value[0] in "23456" and passes_luhn(value),
    ),
    # A phone number that has no country code or is adjacent to other digits.
    "telephone": CandidateGenerator(
        re.compile(
            r"(?<![\w+])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,5}\) ?)?"
            r"[0-9]{2,5}(?:[ ./-]?[0-9]{2,4}){1,4}\b"
        ),
        "phone tel call mobile cell fax telefon téléphone teléfono",
        re.compile(
            r"(?:\+\d+ ?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0[1-9]\d{0,3}[ /][\d ]{6,11}"
        ).fullmatch,
    ),
    "ssn": CandidateGenerator(
        re.compile(r"\b[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}\b"),
        "ssn social security taxpayer",
        re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    ),
    "iban": CandidateGenerator(
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
        "iban account bank konto compte cuenta",
        lambda value: iban_remainder(value) == 1,
    ),
    "birthdate": CandidateGenerator(
        re.compile(
            r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b"
        ),
        "born birth birthday dob geboren naissance nacimiento",
        re.compile(r"\b(?:19|20)\d\d\b").search,
    ),
    "street": CandidateGenerator(
        re.compile(r"\b[0-9]{1,5}(?: [A-Z][a-z]{1,20}){2,3}\b"),
        "address lives live ship deliver home",
        re.compile(
            r" (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way|Court)\b"
        ).search,
    ),
    # A key, token or password: any long token-like string, or the value of a key-value pair.
    "secret": CandidateGenerator(
        re.compile(
            r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+={0,2}"
            r"|[:=] ?[\"']?(?P<value>[^\s\"',;]{6,}+)"
        ),
        "token key apikey secret password passwd pwd bearer credential",
        re.compile(r"(?=.*\d)(?=.*[A-Za-z])").match,
    ),
}

# Context words suggesting that a number or code is not PII.
NON_PII_CUES = """order invoice ticket isbn sku serial version build commit checksum sha md5 hash
    total price population published released updated page chapter item ref"""

_NON_PII_CUE_SET = frozenset(NON_PII_CUES.split())
_CONTEXT_CHARS = 48
_MIN_CANDIDATE_CHARS = 6
_PREFILTER_PATTERN = re.compile(r"[0-9@:=\[({]")
_SEPARATORS = " -./:()"


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return a text's rule-based spans and the candidate spans they do not fully cover.

    Rule-based spans are the leftmost non-overlapping matches of each kind, excluding those that
    fail validation. Spans of different kinds may overlap, as may any candidates.
    """
    rule_spans: list[Span] = []
    candidates: list[Span] = []
    offset = 0
    for line in text.split("\n") if _may_contain_pii(text) else ():
        if _may_contain_pii(line):
            covered = bytearray(len(line))
            for kind, start, end in _find_rule_based_spans(line):
                covered[start:end] = b"\1" * (end - start)
                rule_spans.append(Span(kind, offset + start, offset + end))
            candidates += [
                Span(kind, offset + start, offset + end)
                for kind, start, end in _find_candidate_spans(line)
                if covered.find(0, start, end) >= 0
            ]
        offset += len(line) + 1
    return rule_spans, candidates


def extract_span_features(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, format and surrounding context."""
    generator = CANDIDATE_GENERATORS[span.kind]
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + 2]
    words_nearest_first = re.findall(r"[^\W_]+", before.lower())[::-1]
    group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    pii_cue_score = _score_cue_proximity(
        words_nearest_first, frozenset(generator.cues.split())
    )
    non_pii_cue_score = _score_cue_proximity(words_nearest_first, _NON_PII_CUE_SET)
    features = [
        *(span.kind == kind for kind in CANDIDATE_GENERATORS),
        bool(generator.well_formed(value)),
        *(len(value), len(set(value)), sum(map(str.isupper, value)) / len(value)),
        *(sum(group_lengths), len(group_lengths), group_lengths[0], group_lengths[-1]),
        *(value.count(separator) for separator in _SEPARATORS),
        *(pii_cue_score, non_pii_cue_score, pii_cue_score - non_pii_cue_score),
        before.rstrip(" \"'").endswith(("=", ":")),
        bool(re.search(r"[0-9][.,/-]\Z", before) or re.match(r"[.,/-][0-9]", after)),
    ]
    return [float(feature) for feature in features]


def _may_contain_pii(text: str) -> bool:
    return bool(_PREFILTER_PATTERN.search(text)) or " dot " in text or " DOT " in text


def _find_rule_based_spans(line: str) -> Iterator[Span]:
    # Match emails outwards from the @; trying every start position would take quadratic time.
    reversed_line, prev_end = line[::-1], 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(line):
        local_part = _EMAIL_LOCAL_PART_PATTERN.match(
            reversed_line, len(line) - domain.start(), len(line) - prev_end
        )[0]
        if local_part:
            yield Span("email", domain.start() - len(local_part), domain.end())
            prev_end = domain.end()
    for kind, (pattern, is_valid) in _NUMBER_RULES.items():
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(line)
            if is_valid(match[0])
        )


def _find_candidate_spans(line: str) -> Iterator[Span]:
    for kind, generator in CANDIDATE_GENERATORS.items():
        for match in generator.pattern.finditer(line):
            start, end = (
                match.span("value") if match.groupdict().get("value") else match.span()
            )
            if end - start >= _MIN_CANDIDATE_CHARS:
                yield Span(kind, start, end)


def _score_cue_proximity(words_nearest_first: list[str], cues: frozenset[str]) -> float:
    return next(
        (1 / rank for rank, word in enumerate(words_nearest_first, 1) if word in cues),
        0.0,
    )
