"""Cluster near-duplicate documents with a self-join on the Jaccard similarity of word n-grams.

1. Documents with identical n-gram sets are deduplicated into a single *node*.
2. Nodes are shuffled on their MinHash bands. Those that share an LSH *bucket* are candidates.
3. Each candidate is assigned to the group (``family``) of the smallest node in its buckets, and
   large groups are split into *blocks* of bounded size. A text is sent once to each block that may
   contain a match, not once per match or band. A Bloom filter prunes other texts before the shuffle.
4. Each pair of blocks, a *tile*, is verified on the full n-gram sets in one task. It returns
   counts and a spanning forest, so a group's pairs are never written out.

Jaccard distance is a metric, so in a large group all nodes within half the maximum distance of a
central node are linked to each other. Links within this *core* are counted without pairwise
comparison, so a dense group of near-duplicates takes linear time. Sparser groups require a cross
product of their blocks, with one task per block pair.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.llm import minhash
from lakerecon.llm.batches import map_texts, values
from lakerecon.llm.bloom import BloomFilter
from lakerecon.llm.corpus import DOCUMENT_COLUMNS
from lakerecon.scaling.components import connected_components
from lakerecon.scaling.joins import skew_safe_join, matching
from lakerecon.scaling.keyed import keep_last, union_by_name
from lakerecon.sources.scratch import materialize

# Fixed overhead added to a node's n-gram count when sizing blocks. Bounds the nodes per tile.
_NODE_WEIGHT = 1024
# Buckets at least this large take priority in group assignment, so that each spans few groups.
_LARGE_BUCKET_SIZE = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    A pair exactly at ``threshold`` is found with probability ``recall``, rising with similarity.
    ``block_ngrams`` is the expected block size; it bounds memory without dropping matches.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_ngrams: int = 200_000


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the cluster (``class_id``) and number of similar documents (``n_links``) per ``doc_id``.

    A cluster is a connected component, identified by its smallest id. Case and punctuation are
    ignored. A text too short for an n-gram matches only texts with the same words, and a text with
    no words matches only identical texts, with null treated as empty. Rows that share an id are
    deduplicated to the one with the highest text hash. Rows with a null id are excluded.
    """
    clusters = _cluster_near_duplicates(
        docs, similarity, core_from=(1 + similarity.threshold) / 2
    )
    return clusters.select("doc_id", "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    keep: Sequence[str] = DOCUMENT_COLUMNS,
) -> DataFrame:
    """Return the ``keep`` columns of the row with the smallest id in each ``jaccard_join`` cluster.

    Ties on id and text go to the row that sorts last. Rows with a null id are always retained.
    """
    # Link counts are not needed here, so the core can include every node linked to the centre.
    clusters = _cluster_near_duplicates(
        docs, similarity, core_from=similarity.threshold
    )
    duplicates = materialize(clusters.filter("doc_id != class_id OR rows > 1"))
    key = ["doc_id", "text_hash"]
    id_hash = F.xxhash64("doc_id")
    rows = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text"), F.struct(*keep)
    )
    candidates, unaffected = BloomFilter(duplicates, id_hash).split(
        rows.toDF(*key, "row"), id_hash
    )

    assignments = duplicates.select(
        "doc_id", "class_id", F.col("text_hash").alias("chosen_hash")
    )
    joined = materialize(skew_safe_join(candidates, assignments, ["doc_id"], "left"))
    canonical_rows = joined.filter("doc_id = class_id AND text_hash = chosen_hash")
    deduplicated = canonical_rows.groupBy("doc_id").agg(F.max("row").alias("row"))
    return union_by_name(
        unaffected, joined.filter("class_id IS NULL"), deduplicated
    ).select("row.*")


def _cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, core_from: float
) -> DataFrame:
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text"
    )
    row_count = F.count("*").alias("rows")
    sketches = materialize(
        keep_last(
            _compute_sketches(texts, similarity), ["doc_id"], ["text_hash"], row_count
        )
    )
    nodes = materialize(
        sketches.groupBy("digest", "weight").agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.any_value("bands").alias("bands"),
        )
    )
    candidates = materialize(_candidates(nodes, texts))
    cores = materialize(_find_cores(candidates, similarity, core_from))
    verified = _verify(_assign_tiles(candidates, cores, similarity), similarity)
    edges = materialize(verified.unionByName(_build_core_edges(cores)))

    roots = connected_components(edges.select("node", "neighbour"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    clusters = (
        nodes.join(roots, "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "digest",
            F.coalesce("root", "node").alias("class_id"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
    )
    members = sketches.select("doc_id", "text_hash", "rows", "digest")
    return skew_safe_join(members, clusters, ["digest"]).drop("digest")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    banding = minhash.choose_banding(
        similarity.threshold, similarity.recall, similarity.max_hashes
    )

    def sketch_batch(strings: list[str]) -> dict[str, Sequence]:
        ngram_sets = minhash.build_ngram_sets(strings, similarity.ngram)
        return {
            "digest": [xxhash.xxh3_128_digest(ngrams) for ngrams in ngram_sets],
            "weight": [len(ngrams) + _NODE_WEIGHT for ngrams in ngram_sets],
            "bands": list(minhash.compute_band_hashes(ngram_sets, *banding)),
        }

    schema = "digest binary, weight int, bands array<bigint>"
    return map_texts(texts, sketch_batch, schema, ["doc_id", "text_hash"])


def _candidates(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return nodes sharing a bucket, with text, group (``home``) and total bucket size (``company``)."""
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("smallest"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    assignments = (
        skew_safe_join(node_buckets, shared_buckets, ["bucket"])
        .groupBy("node")
        .agg(
            F.min_by(
                "smallest", F.struct(F.col("size") < _LARGE_BUCKET_SIZE, "smallest")
            ).alias("home"),
            F.sum("size").alias("company"),
            F.collect_list("bucket").alias("buckets"),
        )
    )
    assignments = materialize(
        assignments.join(nodes.select("node", "copies", "weight"), "node")
    )
    prefiltered, _ = BloomFilter(assignments, F.xxhash64("node")).split(
        texts, F.xxhash64("doc_id")
    )
    node_texts = matching(
        prefiltered.withColumnRenamed("doc_id", "node"), assignments, ["node"]
    )
    return assignments.join(
        keep_last(node_texts, ["node"], ["text_hash"]).drop("text_hash"), "node"
    )


def _find_cores(
    candidates: DataFrame, similarity: SimilarityConfig, core_from: float
) -> DataFrame:
    """Find nodes near each multi-block group's ``centre``, its node with the largest total bucket size."""
    large_groups = (
        candidates.groupBy("home")
        .agg(
            F.max_by("node", F.struct("company", "node")).alias("node"), F.sum("weight")
        )
        .toDF("home", "node", "weight")
        .filter(F.col("weight") > similarity.block_ngrams)
    )
    centres = candidates.join(materialize(large_groups).select("node"), "node").select(
        "home", F.col("node").alias("centre"), F.col("text").alias("central_text")
    )

    def compute_similarity(
        texts: list[str], central_texts: list[str]
    ) -> dict[str, Sequence]:
        unique_texts = list({*texts, *central_texts})
        ngram_sets = dict(
            zip(unique_texts, minhash.build_ngram_sets(unique_texts, similarity.ngram))
        )
        pairs = zip(texts, central_texts)
        return {
            "jaccard": [
                minhash.jaccard(ngram_sets[text], ngram_sets[centre])
                for text, centre in pairs
            ]
        }

    paired = skew_safe_join(candidates, materialize(centres), ["home"])
    keep = ["node", "centre", "copies"]
    inputs = ["text", "central_text"]
    scored = map_texts(paired, compute_similarity, "jaccard double", keep, inputs)
    return scored.filter(F.col("jaccard") >= core_from).select(*keep)


def _build_core_edges(cores: DataFrame) -> DataFrame:
    core_sizes = cores.groupBy("centre").agg(F.sum("copies").alias("documents"))
    link_count = F.col("documents") - F.col("copies")
    return skew_safe_join(cores, core_sizes, ["centre"]).select(
        "node", F.col("centre").alias("neighbour"), link_count.alias("links")
    )


def _assign_tiles(
    candidates: DataFrame, cores: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replicate each candidate to every block of each group that shares a bucket with it.

    Any two nodes in a bucket are compared in exactly one tile, unless they are in the same core.
    """
    members = candidates.join(cores.select("node", "centre"), "node", "left").select(
        "node",
        "weight",
        "buckets",
        "home",
        F.col("centre").isNotNull().alias("is_core"),
    )
    n_blocks = F.least(F.ceil(F.sum("weight") / similarity.block_ngrams), F.count("*"))
    groups = members.groupBy("home", "is_core").agg(n_blocks.alias("blocks"))
    node_buckets = materialize(
        skew_safe_join(members, groups, ["home", "is_core"]).select(
            "node", F.struct("home", "is_core", "blocks").alias("family"), "buckets"
        )
    ).select("node", "family", F.explode("buckets").alias("bucket"))

    bucket_groups = node_buckets.select(
        "bucket", F.col("family").alias("other")
    ).distinct()
    node_group_pairs = (
        skew_safe_join(node_buckets, bucket_groups, ["bucket"])
        .filter(~F.col("family.is_core") | (F.col("family") != F.col("other")))
        .select("node", "family", "other")
        .distinct()
    )
    source_block = F.xxhash64("family", F.pmod(F.xxhash64("node"), "family.blocks"))
    target_block = F.xxhash64("other", "block_no")
    return (
        node_group_pairs.join(
            candidates.select("node", "copies", "text").hint("merge"), "node"
        )
        .withColumn(
            "block_no", F.explode(F.sequence(F.lit(0), F.col("other.blocks") - 1))
        )
        .select(
            F.least(source_block, target_block).alias("low_block"),
            F.greatest(source_block, target_block).alias("high_block"),
            source_block.alias("block"),
            *("node", "copies", "text"),
        )
    )


def _verify(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each linked node's smallest reachable node and link count within each tile."""

    def verify_tile(block_ids: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        node, copies, block = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        low_idx, high_idx = (
            np.flatnonzero(block == block_id.as_py()) for block_id in block_ids
        )
        ngram_sets = minhash.build_ngram_sets(values(tile["text"]), similarity.ngram)
        rows, columns = np.nonzero(
            minhash.jaccard_matrix(ngram_sets, low_idx, high_idx)
            >= similarity.threshold
        )
        src, dst = low_idx[rows], high_idx[columns]
        is_unique_edge = (block[src] != block[dst]) | (src < dst)
        src = src[is_unique_edge]
        dst = dst[is_unique_edge]

        link_counts = np.zeros(len(node), np.int64)
        np.add.at(link_counts, np.append(src, dst), copies[np.append(dst, src)])
        roots = node[_find_connected_components(len(node), src, dst)]
        return pa.table(
            {"node": node, "neighbour": roots, "links": link_counts}
        ).filter(link_counts > 0)

    by_tile = tiles.groupBy("low_block", "high_block")
    return by_tile.applyInArrow(
        verify_tile, "node bigint, neighbour bigint, links bigint"
    )


def _find_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root
