"""Mix sources to target weights by interleaving fixed-size blocks in a low-discrepancy order.

Slot ``i`` of the output stream maps to the golden-ratio point ``i * stride mod num_slots`` and is
assigned to the source whose cumulative range contains that point. Any contiguous range of slots
then approximates the target proportions, and because the points form a permutation, the full stream
matches them exactly. Each source's documents are shuffled, concatenated and split into blocks; its
n-th block fills its n-th slot.

Everything uses the DataFrame API. Ranks and offsets come from range-partitioned windows, so neither
a large source nor a large number of sources ends up in a single task.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.scaling.joins import skew_safe_join
from lakerecon.scaling.ordered import (
    agg_following,
    agg_preceding,
    number_rows,
    with_running_values,
)
from lakerecon.sources.scratch import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_STRIDE_SEARCH_LIMIT = 200
_POINTS_PER_CELL = 1024
_SLOTS_PER_TASK = 5_000_000


class Mix(NamedTuple):
    """Metadata for a data mix, without the document texts.

    ``documents`` has one row per input row: ``doc_id``, ``size``, ``source_size``, the source's
    ``target``, the number of words ``taken`` and ``source``. ``pieces`` defines the output stream
    when ordered by ``slot`` and ``position``: each row covers ``taken`` words of a document,
    starting at ``first_word``, in the given ``epoch`` of its source. All indices are zero-based.
    """

    documents: DataFrame
    pieces: DataFrame


def mix_sources(
    docs_df: DataFrame,
    weights_df: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Sample ``share`` times the corpus word count, allocated across sources by weight.

    ``weights_df`` has ``source`` and ``weight`` columns. Words are delimited by ASCII whitespace.
    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed by
    weight to the other sources, up to their caps. Each source contributes its target rounded to a
    whole word, so only its last block may be partial.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    multiple weights for a source are summed. Null and empty texts have size 0. Duplicate rows count
    as separate documents. The result is deterministic for the same rows and ``seed``, regardless of
    row order or partitioning.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative, and max_epochs and block_words be positive"
        )
    word_count = F.zeroifnull(
        F.regexp_count("text", F.lit(f"[^{_WHITESPACE_CHARS}]+"))
    ).cast("bigint")
    doc_sizes_df = materialize(
        docs_df.select(
            _document_key(),
            _source_key(),
            word_count.alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    targets_df = materialize(
        _compute_source_targets(doc_sizes_df, weights_df, share, max_epochs)
    )
    doc_targets_df = materialize(skew_safe_join(doc_sizes_df, targets_df, ["origin"]))
    blocks_df = _split_into_blocks(doc_targets_df, block_words, seed)
    pieces_df = materialize(
        skew_safe_join(
            blocks_df, _build_schedule(targets_df, block_words), ["block", "origin"]
        )
    )

    sampled_counts_df = pieces_df.groupBy("row").agg(F.sum("taken").alias("taken"))
    doc_stats_df = doc_targets_df.join(sampled_counts_df, "row", "left").select(
        *("document.doc_id", "size", "source_size", "target"),
        *(F.zeroifnull("taken").alias("taken"), "origin.source"),
    )
    return Mix(
        doc_stats_df,
        pieces_df.select("*", "document.doc_id", "origin.source").drop("origin"),
    )


def attach_mix_texts(
    docs_df: DataFrame, mix: Mix, keep: Sequence[str] = ()
) -> DataFrame:
    """Join the pieces of ``mix`` back to ``docs_df`` to add their ``text`` and ``keep`` columns.

    A document contained entirely in one block is unchanged. Other documents are split at word
    starts, preserving all whitespace after the first word.
    """
    piece_cols = ["slot", "position", "epoch", "first_word", "taken"]
    doc_cols = ["doc_id", "source", "size", "source_size", "target"]
    passthrough_cols = [
        name for name in keep if name.lower() not in (*piece_cols, *doc_cols, "text")
    ]
    # Use a string join key: a struct would need a cast, preventing reuse of the texts' partitioning.
    piece_key, doc_key = (
        key.cast("string").alias("key") for key in (F.col("document"), _document_key())
    )
    pieces_by_doc_df = mix.pieces.groupBy("row", piece_key, *doc_cols).agg(
        F.collect_list(F.struct(*piece_cols)).alias("pieces"),
        F.bool_or(F.col("taken") < F.col("size")).alias("is_cut"),
    )
    texts_df = docs_df.select(
        doc_key, "text", F.struct(*passthrough_cols).alias("kept")
    )
    deduped_df = (
        texts_df.groupBy("key")
        .agg(F.any_value("text"), F.max("kept"))
        .toDF(*texts_df.columns)
    )

    words = F.regexp_extract_all(
        "text", F.lit(f"[^{_WHITESPACE_CHARS}]+[{_WHITESPACE_CHARS}]*"), 0
    )
    piece_words = F.slice(
        "words", F.col("first_word").cast("int") + 1, F.col("taken").cast("int")
    )
    text = F.when(
        F.col("taken") < F.col("size"), F.array_join(piece_words, "")
    ).otherwise(F.col("text"))
    return (
        deduped_df.join(pieces_by_doc_df.hint("merge"), "key")
        .withColumn("words", F.when(F.col("is_cut"), words))
        .select("*", F.inline("pieces"))
        .select(*piece_cols, *doc_cols, text.alias("text"), "kept.*")
    )


def assign_round_robin_weights(
    docs_df: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""
    sources_df = materialize(
        docs_df.select("source", F.col("source").isNull().alias("is_null")).distinct()
    )
    ranked_df = number_rows(sources_df, [], ["is_null", "source"], "rank")
    weight = F.get(
        F.lit([*map(float, weights)]), ((F.col("rank") - 1) % len(weights)).cast("int")
    )
    return ranked_df.select("source", weight.alias("weight"))


def find_golden_stride(num_slots: int) -> int:
    """Find a low-discrepancy stride near ``num_slots`` divided by the golden ratio.

    The discrepancy of every prefix is bounded by the sum of the continued fraction terms of
    ``stride / num_slots``, so choose the nearby coprime stride that minimizes this sum.
    """

    def discrepancy_bound(stride: int) -> float:
        term_sum, dividend = 0, num_slots
        while stride:
            term_sum, dividend, stride = (
                term_sum + dividend // stride,
                stride,
                dividend % stride,
            )
        return term_sum if dividend == 1 else math.inf

    ideal = round(num_slots * _INVERSE_GOLDEN_RATIO)
    candidates = range(
        max(ideal - _STRIDE_SEARCH_LIMIT // 2, 1), ideal + _STRIDE_SEARCH_LIMIT // 2
    )
    return min(
        candidates, key=lambda stride: (discrepancy_bound(stride), abs(stride - ideal))
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("origin")


def _document_key() -> Column:
    """Build a join key for looking up a row's text, even if ``doc_id`` is null or duplicated."""
    return F.struct("doc_id", F.xxhash64("source", "text").alias("content")).alias(
        "document"
    )


def _compute_source_targets(
    doc_sizes_df: DataFrame, weights_df: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: ``min(cap, weight * scale)``.

    All sources share one scale and saturate in order of ``cap / weight``. Assuming that exactly the
    first k saturate never overestimates the scale and is exact for the correct k, so take the
    maximum over all k.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    valid_weights_df = weights_df.filter((weight > 0) & (weight < math.inf))
    sources_df = materialize(
        doc_sizes_df.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(
            valid_weights_df.groupBy(_source_key()).agg(F.sum(weight).alias("weight")),
            "origin",
            "left",
        )
    )
    word_budget = sources_df.agg(F.sum("source_size") * share).scalar()
    running_totals_df = with_running_values(
        sources_df.filter(weight.isNotNull()).withColumn("full_at", cap / weight),
        [],
        ["full_at", "origin"],
        capped=agg_preceding(F.sum, cap),
        other_weight=agg_following(F.sum, weight),
    )
    candidate_scale = (word_budget - F.zeroifnull("capped")) / (
        weight + F.zeroifnull("other_weight")
    )
    scale = (
        running_totals_df.select(candidate_scale.alias("level"))
        .agg(F.max("level"))
        .scalar()
    )
    target = F.least(cap.cast("double"), F.zeroifnull(scale * weight))
    return sources_df.select(
        "origin", "source_size", target.alias("target")
    ).withColumn("quota", F.round("target").cast("bigint"))


def _build_schedule(targets_df: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``slot`` a source and a ``block`` index, its rank among that source's slots."""
    spark = targets_df.sparkSession
    slot_counts_df = targets_df.filter("quota > 0").select(
        "origin", (_div(F.col("quota") - 1, block_words) + 1).alias("slots")
    )
    num_slots = slot_counts_df.agg(F.sum("slots")).first()[0] or 0
    offsets_df = with_running_values(
        slot_counts_df, [], ["origin"], earlier=agg_preceding(F.sum, "slots")
    )
    low = F.zeroifnull("earlier")
    high = low + F.col("slots") - 1
    # Bin points and ranges into cells so the range join becomes an equi-join.
    cells = F.sequence(_div(low, _POINTS_PER_CELL), _div(high, _POINTS_PER_CELL))
    ranges_df = offsets_df.select(
        "origin", low.alias("low"), high.alias("high"), F.explode(cells).alias("cell")
    )

    point = (
        F.col("id").cast("decimal(19)")
        * find_golden_stride(num_slots)
        % max(num_slots, 1)
    ).cast("bigint")
    points_df = spark.range(
        0, num_slots, numPartitions=num_slots // _SLOTS_PER_TASK + 1
    ).select(
        F.col("id").alias("slot"),
        point.alias("point"),
        _div(point, _POINTS_PER_CELL).alias("cell"),
    )
    assigned_df = (
        points_df.join(ranges_df, "cell")
        .filter("point BETWEEN low AND high")
        .select("origin", "slot")
    )
    ranked_df = number_rows(materialize(assigned_df), ["origin"], ["slot"], "rank")
    return ranked_df.select("origin", "slot", (F.col("rank") - 1).alias("block"))


def _split_into_blocks(
    doc_targets_df: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents per epoch and split them into blocks, up to its quota."""
    epochs = F.sequence(F.lit(0), _div(F.col("quota") - 1, F.col("source_size")))
    doc_epochs_df = (
        doc_targets_df.filter("size > 0 AND quota > 0")
        .withColumn("epoch", F.explode(epochs))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "document"))
    )
    order_cols = ["epoch", "draw", "document", "row"]
    offsets_df = with_running_values(
        doc_epochs_df, ["origin"], order_cols, earlier=agg_preceding(F.sum, "size")
    )

    start = F.zeroifnull("earlier")
    end = F.least(start + F.col("size"), "quota")
    blocks = F.sequence(_div(start, block_words), _div(end - 1, block_words))
    block_start = F.col("block") * block_words
    piece_start = F.greatest(start, block_start)
    return (
        offsets_df.filter(start < F.col("quota"))
        .withColumn("block", F.explode(blocks))
        .select(
            *(
                "row",
                "document",
                "origin",
                "size",
                "source_size",
                "target",
                "epoch",
                "block",
            ),
            (piece_start - block_start).alias("position"),
            (piece_start - start).alias("first_word"),
            (F.least(end, block_start + block_words) - piece_start).alias("taken"),
        )
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
