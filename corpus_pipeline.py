"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last return ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; other
columns are dropped, and empty input produces empty output. Usage::

    spark-submit corpus_pipeline.py <input folder> <new output folder>
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.llm import decontamination, jaccard, language, mixing, pii
from lakerecon.llm.corpus import DOCUMENT_COLUMNS, read_table
from lakerecon.llm.pii_examples import generate_synthetic_examples
from lakerecon.session import build_session
from lakerecon.sources.scratch import new_table_path, scratch_scope, write_table

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in one of the labelled languages and set ``lang`` to the predicted language.

    Null texts and texts with no letters are dropped. If no row is labelled, all remaining rows are
    kept with language ``und``.
    """
    model = language.fit_language_model(docs)
    scored = language.identify_languages(docs, model, keep=DOCUMENT_COLUMNS)
    is_confident = F.col("score") >= MIN_LANGUAGE_SCORE
    accepted = scored.filter(
        is_confident if model.languages else F.col("text").rlike(r"\p{L}")
    )
    return accepted.withColumn("lang", F.col("lang_pred")).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group and all null-id rows."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a passage from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    model = pii.fit_pii_model(generate_synthetic_examples(spark))
    redacted = pii.redact_pii(docs, model, keep=["doc_id", "lang", "source"])
    return _add_char_count(redacted).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per text chunk, to be read in ``slot``, ``position`` order.

    Sources are assigned weights 1, 2, 3 round-robin. A document may be skipped, cut at a block
    boundary, or sampled up to three times; ``taken`` is each chunk's word count. Texts with no
    words produce no chunks.
    """
    mix = mixing.mix_sources(docs, mixing.assign_round_robin_weights(docs))
    chunks = _add_char_count(mixing.attach_mix_texts(docs, mix, keep=["lang"]))
    return chunks.select(*dict.fromkeys([*DOCUMENT_COLUMNS, *chunks.columns]))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet for the next stage to read.

    Stage results are kept under ``spark.checkpoint.dir`` until the application exits. A stage's
    temporary data is deleted as soon as the stage finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        path = new_table_path(spark)
        with scratch_scope(spark):
            docs = write_table(apply_stage(spark, docs, sf_dir), path)
    return docs


def _add_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


if __name__ == "__main__":
    input_dir, output_dir = sys.argv[1:]
    run(build_session("corpus pipeline"), input_dir).write.parquet(output_dir)
