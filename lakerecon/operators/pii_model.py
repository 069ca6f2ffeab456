"""A naive Bayes classifier that predicts from table and column names whether a table contains PII.

Features are the tokens in those names. A token's weight is its log odds ratio between the two
classes, shrunk by its standard error so that insignificant tokens get zero weight. Correlated
tokens, like those in ``birth_date``, count independently, which makes raw scores overconfident.
A linear calibration, fitted on the same training tables, maps them to observed probabilities.

The model is count-based, which makes cross-fitting cheap: each fold's training counts are the
totals minus that fold, so one pass trains every model and no table is scored by a model trained on
its label. It also makes scores independent of how the data is partitioned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.model import TABLE_KEY
from lakerecon.operators.registry import with_column_names
from lakerecon.scaling.joins import skew_safe_join
from lakerecon.scaling.ordered import agg_preceding, with_running_values
from lakerecon.sources.scratch import materialize

PII_KEY = "PII"

NUM_FOLDS = 5
# Fold for unlabelled tables. Its model is trained on all labelled data, so it is the one to save.
FULL_MODEL_FOLD = NUM_FOLDS

# Constant feature added to every table. Its weight is the intercept.
BIAS = "bias"

# Additive smoothing: added to both the number of tables with a token and the number without it.
SMOOTHING_PSEUDOCOUNT = 1.0
# Number of standard errors by which each weight is shrunk towards zero.
STANDARD_ERRORS = 2.0
# Keeps the calibration slope at zero when all tables have the same raw score.
MIN_VARIANCE = 1e-4

# Sum fractional values as decimals so that the result does not depend on row order.
_DECIMAL_TYPE = "decimal(18, 9)"


def label_tables(
    registry: DataFrame, tags: DataFrame, tag_key: str = PII_KEY
) -> DataFrame:
    """Return ``features``, ``label`` and ``fold`` for each table with named columns.

    Untagged tables get a null label because they may never have been reviewed.
    """
    labels = tags.groupBy(*TABLE_KEY).agg(
        F.bool_or(F.col("tag_key") == tag_key).alias("label")
    )
    fold = F.when(F.col("label").isNull(), FULL_MODEL_FOLD).otherwise(
        F.pmod(F.hash(*TABLE_KEY), NUM_FOLDS)
    )
    return (
        with_features(registry).join(labels, TABLE_KEY, "left").withColumn("fold", fold)
    )


def with_features(registry: DataFrame) -> DataFrame:
    """Extract distinct ``features`` for each table with at least one column name."""

    def tokenize(text: Column, prefix: str) -> Column:
        spaced = F.regexp_replace(text, "([a-z])([A-Z])", "$1 $2")
        tokens = F.regexp_extract_all(F.lower(spaced), F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{prefix}:"), token))

    table_tokens = tokenize(F.col("table_name"), "table")
    column_tokens = tokenize(F.array_join("names", " "), "column")
    features = F.array_distinct(F.concat(F.lit([BIAS]), table_tokens, column_tokens))
    return with_column_names(registry).select(*TABLE_KEY, features.alias("features"))


def _compute_training_counts(tables: DataFrame) -> DataFrame:
    """For each feature and fold, count the tables in other folds with that feature, by label."""
    label = F.col("label")

    def count_excluding_fold(fold: int) -> Column:
        is_training = F.col("fold") != fold
        return F.struct(
            F.lit(fold).alias("fold"),
            F.count_if(is_training & label).alias("true_with"),
            F.count_if(is_training & ~label).alias("false_with"),
        )

    return (
        tables.filter(label.isNotNull())
        .select("fold", label, F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.array(*map(count_excluding_fold, range(NUM_FOLDS + 1))).alias("folds"))
        .select("feature", F.inline("folds"))
    )


def _compute_weights(tables: DataFrame) -> DataFrame:
    counts = materialize(_compute_training_counts(tables))
    is_bias = F.col("feature") == BIAS
    totals = (
        counts.filter(is_bias).drop("feature").toDF("fold", "true_all", "false_all")
    )
    totals = totals.filter("true_all > 0 AND false_all > 0")

    # Split pseudocounts by the class prior, so that rare tokens are smoothed towards zero weight.
    true_rate = F.col("true_all") / (F.col("true_all") + F.col("false_all"))
    true_pseudocount = SMOOTHING_PSEUDOCOUNT * true_rate
    false_pseudocount = SMOOTHING_PSEUDOCOUNT * (1 - true_rate)
    true_with = F.col("true_with") + true_pseudocount
    false_with = F.col("false_with") + false_pseudocount
    true_without = F.col("true_all") - F.col("true_with") + true_pseudocount
    false_without = F.col("false_all") - F.col("false_with") + false_pseudocount

    prior_logit = F.log(F.col("true_all") / F.col("false_all"))
    present_logit = F.log(true_with / false_with)
    absent_logit = F.log(true_without / false_without)
    std_error = F.sqrt(
        1 / true_with + 1 / false_with + 1 / true_without + 1 / false_without
    )
    shrinkage = 1 - F.try_divide(
        STANDARD_ERRORS * std_error, F.abs(present_logit - absent_logit)
    )

    significant = skew_safe_join(counts.filter(~is_bias), totals, ["fold"]).filter(
        shrinkage > 0
    )
    # The intercept is the log odds for a table with no significant tokens.
    terms = (
        significant.select(
            "fold",
            "feature",
            (shrinkage * (present_logit - absent_logit)).alias("weight"),
        )
        .union(
            significant.select(
                "fold", F.lit(BIAS), shrinkage * (absent_logit - prior_logit)
            )
        )
        .union(totals.select("fold", F.lit(BIAS), prior_logit))
    )
    weight = F.sum(F.col("weight").cast(_DECIMAL_TYPE))
    return terms.groupBy("fold", "feature").agg(weight.alias("weight"))


def _naive_score() -> Column:
    return 1 / (1 + F.exp(-F.sum("weight").cast("double")))


def _fit_calibration(tables: DataFrame, weights: DataFrame) -> DataFrame:
    """Fit a least-squares regression of labels on raw scores over each fold's training tables."""
    features = tables.filter(F.col("label").isNotNull()).select(
        *TABLE_KEY,
        "label",
        F.col("fold").alias("own_fold"),
        F.explode("features").alias("feature"),
    )
    training_scores = (
        skew_safe_join(features, weights, ["feature"])
        .filter("fold != own_fold")
        .groupBy(*TABLE_KEY, "label", "fold")
        .agg(_naive_score().alias("naive"))
    )

    def mean(value: Column) -> Column:
        return F.sum(value.cast(_DECIMAL_TYPE)).cast("double") / F.count("*")

    raw_score = F.col("naive")
    label = F.col("label").cast("double")
    covariance = mean(raw_score * label) - mean(raw_score) * mean(label)
    variance = mean(raw_score * raw_score) - mean(raw_score) * mean(raw_score)
    slope = F.greatest(covariance / (variance + MIN_VARIANCE), F.lit(0.0))
    return training_scores.groupBy("fold").agg(
        slope.alias("slope"), (mean(label) - slope * mean(raw_score)).alias("offset")
    )


def train(tables: DataFrame) -> DataFrame:
    """Train each ``fold``'s model on the other folds, returning ``feature, weight, slope, offset``.

    Folds whose training data contains only one class produce no rows.
    """
    weights = materialize(_compute_weights(tables))
    return skew_safe_join(
        weights, materialize(_fit_calibration(tables, weights)), ["fold"]
    )


def score(tables: DataFrame, models: DataFrame) -> DataFrame:
    """Score each table with its fold's model, defaulting to 0.5 if the fold has no model."""
    features = tables.select(
        *TABLE_KEY, "label", "fold", F.explode("features").alias("feature")
    )
    probability = F.coalesce(
        F.max("offset") + F.max("slope") * _naive_score(), F.lit(0.5)
    )
    return (
        skew_safe_join(features, models, ["fold", "feature"], "left")
        .groupBy(*TABLE_KEY, "label")
        .agg(F.least(F.greatest(probability, F.lit(0.0)), F.lit(1.0)).alias("score"))
    )


def score_unlabelled(registry: DataFrame, model: DataFrame) -> DataFrame:
    """Score any tables with a saved full model."""
    unlabelled = {"label": F.lit(None).cast("boolean"), "fold": F.lit(FULL_MODEL_FOLD)}
    return score(with_features(registry).withColumns(unlabelled), model).drop("label")


def compute_holdout_metrics(scores: DataFrame) -> DataFrame:
    """Return one row with label counts, AUC, Brier score, and precision and recall at 0.5."""
    positives = F.col("trues")
    negatives = F.col("falses")
    score_col = F.col("score")
    by_score = (
        scores.filter(F.col("label").isNotNull())
        .groupBy("score")
        .agg(
            F.count_if("label").alias("trues"),
            F.count_if(~F.col("label")).alias("falses"),
        )
        .withColumn("everything", F.lit(0))
    )
    ranked = with_running_values(
        by_score,
        ["everything"],
        ["score"],
        falses_below=agg_preceding(F.sum, negatives),
    )
    u_statistic = F.sum(positives * (F.zeroifnull("falses_below") + negatives / 2))
    squared_error = F.sum(positives * (1 - score_col) ** 2 + negatives * score_col**2)
    true_positives = F.zeroifnull(F.sum(F.when(score_col > 0.5, positives)))
    return ranked.agg(
        F.zeroifnull(F.sum(positives)).alias("true_tables"),
        F.zeroifnull(F.sum(negatives)).alias("false_tables"),
        F.try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
        (squared_error / F.sum(positives + negatives)).alias("brier"),
        (true_positives / F.sum(F.when(score_col > 0.5, positives + negatives))).alias(
            "precision"
        ),
        F.try_divide(true_positives, F.sum(positives)).alias("recall"),
    )
