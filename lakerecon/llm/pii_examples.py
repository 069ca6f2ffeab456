"""Synthetic PII training examples, for use when no hand-labelled data is available.

All values are randomly generated rather than taken from real people. Each example contains either
PII or a hard negative, such as an order number, a release date or a checksum.
"""

import random
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakerecon.llm.batches import records_to_columns, map_texts
from lakerecon.llm.pii_spans import (
    CANDIDATE_GENERATORS,
    NON_PII_CUES,
    Span,
    iban_remainder,
    passes_luhn,
)

# Format placeholders: # is a digit, % a digit from 1 to 8, ~ a hex digit, ? a letter or digit,
# & a word and ^ a capitalized word. These formats are PII regardless of context.
_DISTINCTIVE_FORMATS = {
    "mailbox": [
        "& [at] & [dot] com",
        "&.&(at)&.org",
        "& at & dot net",
        "&## @ &.com",
        "&{at}&.de",
    ],
    "host": [
        "2001:db8:~~~~::~~~~",
        "2~~~:~~~~:~~~:~~~~:~~~~:~~:~~~~:~~~~",
        "fe80::~~~~:~~~~",
    ],
    "pan": [
        "4###############",
        "5### #### #### ####",
        "4###.####.####.####",
        "37#############",
    ],
    "telephone": [
        *("(###) ###-####", "+1 (###) ###-####", "%##-###-####", "%##.###.####"),
        *("0%# #### ####", "0% ## ## ## ##", "0%## #######"),
    ],
    "ssn": ["%0#-%#-%###"],
    "iban": [
        "DE00##################",
        "ES00 #### #### #### #### ####",
        "GB00 BANK #### #### ##",
    ],
    "street": ["%## ^ Street", "%# ^ ^ Road", "%### ^ Ave", "% ^ Lane"],
}
# Formats that are PII only when preceded by a cue word.
_AMBIGUOUS_FORMATS = {
    "telephone": ["%#########", "%##-####", "0%#########"],
    "ssn": ["%0#%#%###", "%0# %# %###"],
    "birthdate": ["19##-0%-1#", "200#-1%-2%", "1#.0%.19##", "%/2%/19##", "1#/0%/200#"],
    "secret": [
        "~" * 40,
        "~" * 32,
        "~" * 64,
        "#" + "?" * 23,
        "&_#" + "?" * 30,
        "^##!&",
        "&&##",
    ],
}
# Formats that are never PII.
_NON_PII_FORMATS = [
    *(
        "1#:%#:%#",
        "19##-20##",
        "%## ### ###",
        "%.##.####",
        "978-#-###-#####-#",
        "%####.##",
    ),
    *(
        "%# ## ## ##",
        "%#####",
        "& at &.com",
        "& at & dot &",
        "%# ^ ^",
        "20## ^ ^ ^",
        "&: &&",
    ),
    *(
        "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
        "https://&.org/&/####/&",
        "%##.###.###.###",
    ),
    *("#" * 12, "0" + "#" * 15, "1" + "#" * 12, "9" + "#" * 15, "8###-####-####-####"),
]
_CUE_TEMPLATES = [
    "{cue} {value}",
    "{cue}: {value}",
    "{cue} is {value}",
    '{cue} = "{value}"',
]
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "12345678",
    "~": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
}
_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def generate_synthetic_examples(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` with their ground-truth ``spans``."""

    def generate_batch(seeds: list[int]) -> dict[str, Sequence]:
        return records_to_columns(
            [_generate_example(random.Random(seed)) for seed in seeds], "text", "spans"
        )

    return map_texts(
        spark.range(count), generate_batch, _SCHEMA, keep=[], inputs=["id"]
    )


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    kind, value, cue = _generate_value(rng)
    cue_prefix, cue_suffix = (
        rng.choice(_CUE_TEMPLATES).split("{value}") if cue else ("", "")
    )
    prefix = _generate_filler_text(rng) + cue_prefix.format(
        cue=rng.choice([str.lower, str.upper, str.title])(cue)
    )
    suffix = cue_suffix + rng.choice([" ", ". ", ", "]) + _generate_filler_text(rng)
    if kind == "pan" or value.startswith("+"):
        # Append digits: on its own, the value would match a rule and never become a candidate.
        suffix = f" {_fill_placeholders(rng, '#' * rng.randint(5, 16))}{suffix}"
    spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
    return prefix + value + suffix, spans


def _generate_value(rng: random.Random) -> tuple[str | None, str, str]:
    """Return a random ``(kind, value, cue)``. ``kind`` is None for non-PII; ``cue`` may be empty."""
    non_pii_cue = rng.choice(
        ["", rng.choice(NON_PII_CUES.split()), _fill_placeholders(rng, "&")]
    )
    formats = rng.choices(
        [_DISTINCTIVE_FORMATS, _AMBIGUOUS_FORMATS, None], weights=[2, 2, 1]
    )[0]
    if formats is None:
        return None, _fill_placeholders(rng, rng.choice(_NON_PII_FORMATS)), non_pii_cue
    kind = rng.choice(list(formats))
    value = _fill_placeholders(rng, rng.choice(formats[kind]))
    cue = rng.choice(CANDIDATE_GENERATORS[kind].cues.split())
    if formats is _AMBIGUOUS_FORMATS:
        value = rng.choice([value, value, value.upper()])
        return rng.choice([(kind, value, cue), (None, value, non_pii_cue)])
    valid_value = _apply_check_digits(kind, value)
    if valid_value != value and rng.random() < 0.5:
        return None, value, non_pii_cue
    return kind, valid_value, rng.choice(["", cue])


def _apply_check_digits(kind: str, value: str) -> str:
    if kind == "pan":
        return next(
            filter(passes_luhn, (value[:-1] + digit for digit in string.digits))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value


def _generate_filler_text(rng: random.Random) -> str:
    return _fill_placeholders(rng, "& " * rng.randint(0, 6))


def _fill_placeholders(rng: random.Random, pattern: str) -> str:
    def expand_char(char: str) -> str:
        if char in "&^":
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
            return word if char == "&" else word.title()
        return rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char))

    return "".join(map(expand_char, pattern))
