"""Data stewardship jobs that find missing tags and tables that may contain PII."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.model import TABLE_KEY, TAG_KEY
from lakerecon.operators import governance, pii_model, similarity
from lakerecon.operators.entities import filter_cluster_entities
from lakerecon.operators.tags import mark_owned
from lakerecon.plans.catalog import Catalog
from lakerecon.plans.feeds import load_all_fetches
from lakerecon.scaling.joins import skew_safe_join
from lakerecon.sources.outputs import RunOutput
from lakerecon.sources.scratch import materialize


def sensitive_tag_gaps(
    spark: SparkSession, input_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Find registered tables whose topic is tagged as sensitive but whose catalog entry is not."""
    catalog = Catalog.open(spark, input_dir, state_dir)
    scopes = catalog.inputs.scopes()
    feed = load_all_fetches(catalog.inputs, scopes)
    return governance.find_sensitive_tag_gaps(
        filter_cluster_entities(feed.entries(scopes)),
        feed.snapshots,
        catalog.registered(),
        catalog.tags,
    )


def tag_coverage_rollup(
    spark: SparkSession, input_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Report tag coverage and ownership for registered tables by schema and environment."""
    catalog = Catalog.open(spark, input_dir, state_dir)
    tables = materialize(
        catalog.registered("environment_id").select(*TABLE_KEY, "environment_id")
    )
    tags_with_ownership = mark_owned(
        skew_safe_join(catalog.tags.select(*TAG_KEY), tables, TABLE_KEY),
        catalog.ownership,
    )
    return governance.tag_coverage_rollup(tables, tags_with_ownership)


def approx_tag_cardinality(
    spark: SparkSession, input_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Estimate each tag key's cardinality to distinguish controlled vocabularies from free text."""
    return governance.approx_tag_cardinality(
        Catalog.open(spark, input_dir, state_dir).tags
    )


def similar_untagged_tables(
    spark: SparkSession,
    input_dir: str,
    *,
    state_dir: str | None = None,
    tag_key: str = pii_model.PII_KEY,
) -> DataFrame:
    """Find tables without a PII tag whose columns closely match those of a PII-tagged table."""
    catalog = Catalog.open(spark, input_dir, state_dir)
    pii_tags = catalog.tags.filter(F.col("tag_key") == tag_key)
    return similarity.find_similar_unmarked_tables(catalog.registry, pii_tags)


def suggest_pii_tags(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    tag_key: str = pii_model.PII_KEY,
) -> DataFrame:
    """Train a name-based PII classifier on tagged tables and score all tables.

    Writes the scores, holdout metrics and the model, which ``pii_model.score_unlabelled`` can
    apply to new tables. Tags are not modified.
    """
    catalog = Catalog.open(spark, input_dir, state_dir)
    output = RunOutput(spark, output_dir)
    labelled_tables = materialize(
        pii_model.label_tables(catalog.registry, catalog.tags, tag_key)
    )
    models = pii_model.train(labelled_tables)
    scores, _ = output.write_all(
        scores=pii_model.score(labelled_tables, models),
        model=models.filter(F.col("fold") == pii_model.FULL_MODEL_FOLD),
    )
    output.write("quality", pii_model.compute_holdout_metrics(scores))
    return scores
