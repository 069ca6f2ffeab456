"""Jobs that run each operator on the full tables in an input directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.llm import (
    decontamination,
    jaccard,
    language,
    licenses,
    mixing,
    pii,
    substrings,
    toxicity,
)
from lakerecon.llm.corpus import held_out, read_table
from lakerecon.llm.pii_examples import generate_synthetic_examples
from lakerecon.llm.pii_spans import RULE_BASED_KINDS

TOXICITY_THRESHOLD = 0.7


def jaccard_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard.jaccard_join(read_table(spark, input_dir, "documents"))


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample with round-robin source weights 1, 2, 3 and return each document's contribution."""
    docs = read_table(spark, input_dir, "documents")
    return mixing.mix_sources(docs, mixing.assign_round_robin_weights(docs)).documents


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching items."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the license texts, notices and statements in every document."""
    return licenses.scan_licenses(read_table(spark, input_dir, "documents"))


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove long passages that already appeared earlier in the corpus."""
    return substrings.remove_duplicate_passages(
        read_table(spark, input_dir, "documents")
    )


def language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all of them."""
    docs = read_table(spark, input_dir, "documents")
    model = language.fit_language_model(docs.filter(~held_out()))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's rule-based PII matches by kind, and list all spans to redact.

    Spans are serialized as comma-separated ``kind:start:end``. ``base_sha256`` hashes only the
    rule-based spans, so it is stable across retraining. ``n_added`` counts spans the model added.
    """
    model = pii.fit_pii_model(generate_synthetic_examples(spark))
    detections = pii.find_pii(read_table(spark, input_dir, "documents"), model)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    rule_spans = filter_spans(*RULE_BASED_KINDS)
    return detections.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ],
        F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        (F.size("spans") - F.size(rule_spans)).cast("bigint").alias("n_added"),
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a toxicity model on the labels of two thirds of the documents and score all of them."""
    docs = read_table(spark, input_dir, "documents")
    labels = read_table(spark, input_dir, "labels").filter(~held_out())
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
