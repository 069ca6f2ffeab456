"""Build chat transcripts from messages that quote each other, as in email and forum threads.

Quoted passages are hashed and joined to the earliest message in the conversation that contains
them, which identifies each message's parent. Conversations are then rendered in reply order with
quotes removed. No step requires a whole conversation to fit in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.llm.batches import records_to_columns, map_texts
from lakerecon.llm.quote_parsing import hash_passages, split_message
from lakerecon.llm.reply_order import add_depth_first_positions
from lakerecon.scaling.joins import skew_safe_join
from lakerecon.scaling.ordered import number_rows
from lakerecon.sources.scratch import materialize

CHATML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_MESSAGE_KEY = ["thread", "number"]
_PARSED_SCHEMA = """text string, passages array<bigint>,
    quotes array<struct<level: int, passages: array<bigint>, sizes: array<int>>>"""


def link_replies(messages: DataFrame, min_match_ratio: float = 0.5) -> DataFrame:
    """Assign a reply order to messages (``conv_id``, ``turn``, ``role``, ``text``) and strip quotes.

    Adds the zero-based ``position`` in the conversation, ``parent_position``, ``parent_turn``,
    ``n_quotes`` and ``n_linked``. A quote is linked to the earlier message that introduced the
    largest fraction of it, provided that is at least ``min_match_ratio``. A message's parent is the
    source of its outermost linked quote (the latest on a tie), falling back to the previous message.
    Positions follow a depth-first traversal of the reply tree, visiting earlier replies first.

    Duplicate rows are dropped. Null ids form one conversation, null turns sort last, and equal turns
    are ordered by a hash of role and text. A null text becomes empty, and a null role stays null.
    """
    keyed = messages.select(
        F.struct("conv_id").alias("thread"),
        F.struct(
            F.col("turn").isNull().alias("is_unnumbered"),
            "turn",
            F.xxhash64(F.col("role").isNull(), "role", "text").alias("content"),
        ).alias("sent"),
        "role",
        "text",
    )
    message_numbers = number_rows(
        materialize(keyed.select("thread", "sent").distinct()),
        ["thread"],
        ["sent"],
        "number",
    )
    raw_parsed = map_texts(
        keyed, _parse_messages, _PARSED_SCHEMA, ["thread", "sent", "role"]
    )
    parsed = materialize(
        raw_parsed.dropDuplicates(["thread", "sent"]).join(
            message_numbers, ["thread", "sent"]
        )
    )

    number = F.col("number")
    parent = F.coalesce("source", F.when(number > 1, number - 1))
    replies = parsed.join(
        _resolve_quote_sources(parsed, min_match_ratio), _MESSAGE_KEY, "left"
    ).select(
        *_MESSAGE_KEY,
        "sent.turn",
        parent.alias("parent"),
        F.zeroifnull("n_linked").alias("n_linked"),
    )
    positioned = materialize(add_depth_first_positions(materialize(replies)))
    parents = positioned.select("thread", "number", "position", "turn").toDF(
        "thread", "parent", "parent_position", "parent_turn"
    )
    bodies = parsed.select(
        *_MESSAGE_KEY, "role", "text", F.size("quotes.level").alias("n_quotes")
    )
    return (
        skew_safe_join(positioned, parents, ["parent", "thread"], "left")
        .join(bodies.hint("merge"), _MESSAGE_KEY)
        .select(
            *("thread.conv_id", "position", "turn", "role", "text"),
            *("parent_position", "parent_turn", "n_quotes", "n_linked"),
        )
    )


def format_chats(
    linked: DataFrame, template: str = CHATML_TEMPLATE, part_messages: int = 256
) -> DataFrame:
    """Render the output of ``link_replies``, formatting each role and text with ``template``.

    Conversations with more than ``part_messages`` messages are split into rows numbered by ``part``.
    ``turns`` and ``parent_turns`` are in message order. A null role is rendered as ``unknown``.
    """
    rendered = F.format_string(template, F.coalesce("role", F.lit("unknown")), "text")
    message = F.struct("position", "turn", "parent_turn", rendered.alias("rendered"))
    part = F.floor(F.col("position") / part_messages)
    return (
        linked.groupBy("conv_id", part.alias("part"))
        .agg(
            F.sort_array(F.collect_list(message)).alias("messages"),
            *[F.sum(name).alias(name) for name in ("n_quotes", "n_linked")],
        )
        .select(
            *("conv_id", "part", "n_quotes", "n_linked"),
            F.col("messages.turn").alias("turns"),
            F.col("messages.parent_turn").alias("parent_turns"),
            F.array_join("messages.rendered", "").alias("text"),
        )
    )


def _parse_messages(texts: list[str]) -> dict[str, Sequence]:
    records = []
    for body, quotes in map(split_message, texts):
        hashed_quotes = [(quote.level, hash_passages(quote.text)) for quote in quotes]
        quote_records = [
            (level, list(sizes), list(sizes.values())) for level, sizes in hashed_quotes
        ]
        records.append(
            (body, list(hash_passages(body, with_lines=True)), quote_records)
        )
    return records_to_columns(records, "text", "passages", "quotes")


def _resolve_quote_sources(parsed: DataFrame, min_match_ratio: float) -> DataFrame:
    """Return the parent (``source``) and ``n_linked`` for each message with a linked quote."""
    passage_sources = (
        parsed.select(*_MESSAGE_KEY, F.explode("passages").alias("passage"))
        .groupBy("thread", "passage")
        .agg(F.min("number").alias("source"))
    )
    quote_key = [*_MESSAGE_KEY, "quote_no", "level", "quote_size"]
    quoted_passages = (
        parsed.select(*_MESSAGE_KEY, F.posexplode("quotes").alias("quote_no", "quote"))
        .select(
            *_MESSAGE_KEY,
            *("quote_no", "quote.level", F.array_max("quote.sizes")),
            F.inline(F.arrays_zip("quote.passages", "quote.sizes")),
        )
        .toDF(*quote_key, "passage", "size")
    )
    best_per_quote = (
        skew_safe_join(quoted_passages, passage_sources, ["passage", "thread"])
        .filter("source < number")
        .groupBy(*quote_key, "source")
        .agg(F.sum("size").alias("found"))
        .filter(F.col("found") >= min_match_ratio * F.col("quote_size"))
        .groupBy(*quote_key)
        .agg(F.max_by("source", F.struct("found", "source")).alias("source"))
    )
    return best_per_quote.groupBy(*_MESSAGE_KEY).agg(
        F.max_by("source", F.struct(-F.col("level"), "source")).alias("source"),
        F.count("*").alias("n_linked"),
    )
