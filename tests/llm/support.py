"""Synthetic text and small corpora for testing the corpus operators."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.llm.corpus import SCHEMAS

SYLLABLES = {
    "ka": "ka ki ko ku ta ti to na ni no ra ri ro ya yo".split(),
    "sh": "sch ung eit ach ber gen lich zer pfl wür öst eck".split(),
    "ru": "да но ви ка ло ст пр ен ов жи чу ры".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row size score spans node bucket digest weight document origin block slot shared
    matches features fold text_hash source_row key_parity block_no thread number position""".split()


def generate_text(seed: int, num_words: int, lang: str = "ka") -> str:
    rng = Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def replace_words(text: str, positions, prefix: str = "other") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def documents(spark: SparkSession, rows, partitions: int = 2) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text[, lang[, source]])`` rows.

    Adds columns with conflicting names, which must not affect the operators.
    """
    padded_rows = [
        (*row, *("ka", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(padded_rows, SCHEMAS["documents"]).coalesce(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )
