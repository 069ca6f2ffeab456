"""Match unmarked tables to marked tables with nearly the same column names.

1. Deduplicate identical column sets.
2. Assign each set to a few dozen LSH buckets, each based on the smallest hashes of its names under
   a fixed seed (a bottom-k MinHash). Sets with a Jaccard similarity of 0.8 share a bucket more than
   99.9% of the time, while sets with only a few names in common never do.
3. Tables built from the same template cause bucket skew. Split those buckets by each set's rarest
   names (prefix filtering), which separates near misses without losing any matches.
4. Compare sets that share a bucket in rounds of increasing size, stopping for each set once it has
   a match.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.functions.names import fold_case
from lakerecon.model import TABLE_KEY
from lakerecon.operators.registry import with_column_names
from lakerecon.scaling.joins import skew_safe_join, filter_by_batch_keys
from lakerecon.scaling.keyed import keep_last, union_by_name
from lakerecon.sources.scratch import materialize

MIN_SIMILARITY = 0.8

# Unequal sets need four common names to reach the threshold, so smaller sets need no buckets.
NAMES_PER_BUCKET = 4
BUCKETS_PER_SET = 32

# Size ratio between consecutive rounds. A bucket with more marked sets than this is skewed.
ROUND_GROWTH_FACTOR = 8


def find_similar_unmarked_tables(
    registry: DataFrame, marked_tables: DataFrame
) -> DataFrame:
    """Return one similar marked table and its similarity for each unmarked table with a match."""
    column_set = F.sort_array(
        F.array_distinct(F.transform("names", lambda name: fold_case(name)))
    )
    tables = materialize(
        with_column_names(registry)
        .join(
            marked_tables.select(*TABLE_KEY, F.lit(True).alias("marked")),
            TABLE_KEY,
            "left",
        )
        .withColumn("names", column_set)
        .withColumn("set_id", F.unhex(F.md5(F.to_json("names"))))
    )
    column_sets = materialize(
        tables.groupBy("set_id").agg(
            F.any_value("names").alias("names"),
            F.min(F.when(F.col("marked"), F.struct(*TABLE_KEY))).alias("match"),
        )
    )
    marked = column_sets.filter(F.col("match").isNotNull())
    matches = union_by_name(
        marked.select("set_id", "match", F.lit(1.0).alias("similarity")),
        *_find_near_matches(
            column_sets.filter(F.col("match").isNull()).drop("match"), marked
        ),
    )
    unmarked = tables.filter(F.col("marked").isNull()).select(*TABLE_KEY, "set_id")
    return skew_safe_join(unmarked, matches, ["set_id"]).select(
        *TABLE_KEY,
        F.col("match.schema_name").alias("match_schema"),
        F.col("match.table_name").alias("match_table"),
        "similarity",
    )


def _jaccard(intersection_size: Column, size: Column, other_size: Column) -> Column:
    return intersection_size / (size + other_size - intersection_size)


def _find_near_matches(unmarked: DataFrame, marked: DataFrame) -> list[DataFrame]:
    """Return each round's matches. *Probes* are unmarked sets and *candidates* are marked sets."""
    candidates = materialize(_assign_rounds(materialize(_assign_lsh_buckets(marked))))
    probes = materialize(_with_last_round(_assign_lsh_buckets(unmarked), candidates))
    if not probes.filter("is_crowded").isEmpty():
        probes, candidates = _split_skewed_buckets(
            probes, candidates, union_by_name(unmarked, marked)
        )

    matches = []
    for round_no in count():
        if probes.isEmpty():
            return matches
        round_candidates = candidates.filter(F.col("wave") == round_no).select(
            "bucket", "set_id"
        )
        pairs = skew_safe_join(
            probes,
            round_candidates.withColumnRenamed("set_id", "marked_id"),
            ["bucket"],
        )
        matches.append(materialize(_best_matches(pairs, unmarked, marked)))
        probes = probes.filter(F.col("last_wave") > round_no).join(
            matches[-1], "set_id", "left_anti"
        )


def _assign_lsh_buckets(column_sets: DataFrame) -> DataFrame:
    def compute_bucket(seed: Column) -> Column:
        sorted_hashes = F.sort_array(
            F.transform("names", lambda name: F.xxhash64(seed, name))
        )
        return F.xxhash64(F.slice(sorted_hashes, 1, NAMES_PER_BUCKET))

    seeds = F.sequence(F.lit(1), F.lit(BUCKETS_PER_SET))
    return column_sets.filter(F.array_size("names") >= NAMES_PER_BUCKET).select(
        "set_id", F.explode(F.transform(seeds, compute_bucket)).alias("bucket")
    )


def _assign_rounds(candidates: DataFrame) -> DataFrame:
    """Assign the candidates in each skewed bucket to rounds by hash, which avoids a sort."""
    bucket_sizes = candidates.groupBy("bucket").agg(F.count("*").alias("crowd"))
    position = F.pmod(F.xxhash64("bucket", "set_id"), F.coalesce("crowd", F.lit(1))) + 1
    return skew_safe_join(
        candidates,
        bucket_sizes.filter(F.col("crowd") > ROUND_GROWTH_FACTOR),
        ["bucket"],
        "left",
    ).select(
        "set_id",
        "bucket",
        F.floor(F.log(float(ROUND_GROWTH_FACTOR), position)).alias("wave"),
        F.col("crowd").isNotNull().alias("is_crowded"),
    )


def _with_last_round(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Filter to probes whose bucket has candidates, and add the bucket's last round number."""
    buckets = candidates.groupBy("bucket", "is_crowded").agg(
        F.max("wave").alias("last_wave")
    )
    return skew_safe_join(probes, buckets, ["bucket"])


def _split_skewed_buckets(
    probes: DataFrame, candidates: DataFrame, column_sets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split each skewed bucket into sub-buckets containing only sets that could still match."""
    skewed_probes = probes.filter("is_crowded")
    skewed_candidates = candidates.filter("is_crowded")
    skewed_sets = filter_by_batch_keys(
        column_sets, union_by_name(skewed_probes, skewed_candidates), ["set_id"]
    )
    prefixes = materialize(_get_prefix_filter_names(skewed_sets))

    sub_bucket_key = ["bucket", "name", "size", "reach"]
    split_candidates = skewed_candidates.join(prefixes, "set_id").withColumn(
        "part", F.xxhash64(*sub_bucket_key)
    )
    sub_buckets = split_candidates.select(
        "bucket", "name", "part", F.struct("size", "reach").alias("offered")
    )
    max_similarity = _jaccard(
        F.least("reach", "offered.reach"), F.col("size"), F.col("offered.size")
    )
    split_probes = skew_safe_join(
        skewed_probes.join(prefixes, "set_id"),
        sub_buckets.distinct(),
        ["bucket", "name"],
    )

    def rebucket(df: DataFrame) -> DataFrame:
        return df.select("set_id", F.col("part").alias("bucket"))

    new_candidates = materialize(_assign_rounds(rebucket(split_candidates)))
    new_probes = _with_last_round(
        rebucket(split_probes.filter(max_similarity >= MIN_SIMILARITY)), new_candidates
    )
    return (
        union_by_name(probes.filter("NOT is_crowded"), materialize(new_probes)),
        union_by_name(candidates.filter("NOT is_crowded"), new_candidates),
    )


def _get_prefix_filter_names(column_sets: DataFrame) -> DataFrame:
    """Return each set's prefix: the names that could be the rarest one it shares with a match.

    ``reach`` is the maximum overlap in that case: the name itself plus all more frequent names.
    """
    names = column_sets.select("set_id", F.explode("names").alias("name"))
    frequencies = names.groupBy("name").agg(F.count("*").alias("uses"))
    rarest_first = F.sort_array(F.collect_list(F.struct("uses", "name")))["name"]
    return (
        skew_safe_join(names, frequencies, ["name"])
        .groupBy("set_id")
        .agg(F.count("*").alias("size"), rarest_first.alias("names"))
        .select("set_id", "size", F.posexplode("names").alias("rarer", "name"))
        .withColumn("reach", F.col("size") - F.col("rarer"))
        .filter(F.col("reach") / F.col("size") >= MIN_SIMILARITY)
    )


def _best_matches(
    pairs: DataFrame, unmarked: DataFrame, marked: DataFrame
) -> DataFrame:
    """Return each unmarked set's best match by exact Jaccard similarity, if it meets the threshold."""
    candidates = marked.withColumnsRenamed({"set_id": "marked_id", "names": "others"})
    pairs = pairs.select("set_id", "marked_id").distinct()
    pairs = skew_safe_join(pairs, candidates, ["marked_id"])
    joined = skew_safe_join(pairs, unmarked, ["set_id"])
    intersection_size = F.array_size(F.array_intersect("names", "others"))
    similarity = _jaccard(
        intersection_size, F.array_size("names"), F.array_size("others")
    )
    scored = joined.select("set_id", "match", similarity.alias("similarity"))
    best = keep_last(scored, ["set_id"], ["similarity", "match"])
    return best.filter(F.col("similarity") >= MIN_SIMILARITY)
