"""Tests for quote-based reply linking and chat formatting. All messages are synthetic."""

import textwrap
from collections import defaultdict
from random import Random

from lakerecon.llm.chats import format_chats, link_replies
from lakerecon.llm.corpus import SCHEMAS
from lakerecon.llm.quote_parsing import hash_passages, split_message
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support.results import collect_sorted_rows


def create_messages_df(spark, records):
    return with_conflicting_columns(
        spark.createDataFrame(records, SCHEMAS["conversations"]).coalesce(2)
    )


def quote_lines(text, marker="> "):
    return "\n".join(marker + line for line in text.split("\n"))


def test_parses_quote_levels_and_drops_attribution_lines():
    text = "Yes.\n\nToday, Ann wrote:\n> Bo wrote:\n>> Lunch?\n> > At one?\n> Maybe.\n\nSee you."
    assert split_message(text) == (
        "Yes.\nSee you.",
        [(2, "Lunch?\nAt one?"), (1, "Maybe.")],
    )


def test_text_after_original_message_separator_is_quoted():
    text = "Fine.\r\n-----Original Message-----\r\nFrom: Ann\r\n\r\nReady?\r\n> Soon."
    assert split_message(text) == ("Fine.", [(1, "Ready?"), (2, "Soon.")])


def test_code_blocks_and_comparisons_are_not_parsed_as_quotes():
    text = "\nShe wrote:\n```\n>>> 2 > 1\n```\nso a > b.\n"
    assert split_message(text) == (text, [])


def test_passage_hashes_ignore_wrapping_case_and_punctuation():
    assert hash_passages("It’s ﬁne, yes. Go on!") == hash_passages(
        "it's fine\nyes.  GO\non"
    )


def test_reconstructs_random_reply_trees_in_depth_first_order(spark_at_scale):
    rng, records, expected = Random(4), [], []
    for conv_id, size in enumerate([400, 30, 2, 1]):
        bodies = [
            f"{generate_text(1000 * conv_id + turn, 20)}. Regards."
            for turn in range(size)
        ]
        parents, messages, children = [None], [bodies[0]], defaultdict(list)
        for turn in range(1, size):
            parent = rng.choice([turn - 1, turn - 1, 0, rng.randrange(turn)])
            nested_quote = (
                ""
                if parents[parent] is None
                else "\n" + quote_lines(bodies[parents[parent]])
            )
            messages.append(
                f"{quote_lines(textwrap.fill(bodies[parent], 40) + nested_quote)}\n{bodies[turn]}"
            )
            parents.append(parent)
            children[parent].append(turn)
        records += [(conv_id, turn, "user", text) for turn, text in enumerate(messages)]
        stack = [0]
        for position in range(size):
            turn = stack.pop()
            expected.append((conv_id, position, turn, parents[turn], bodies[turn]))
            stack += reversed(children[turn])
    linked = link_replies(
        create_messages_df(spark_at_scale, rng.sample(records, len(records)))
    )
    assert (
        collect_sorted_rows(
            linked, "conv_id", "position", "turn", "parent_turn", "text"
        )
        == expected
    )


def test_transcript_places_each_reply_after_its_parent(spark):
    thread = [
        (7, 10, "user", "Hello all. Which port does it use?"),
        (7, 20, "user", "Also:\n- is it free\n- is it fast"),
        (7, 30, "assistant", "> Which port does\n> it use?\nPort 80."),
        (7, 40, "assistant", "> - is it free\nYes.\n> Words from nowhere."),
        (8, 1, None, "> Which port does it use?\nWrong thread."),
    ]
    linked = link_replies(create_messages_df(spark, thread))
    assert collect_sorted_rows(format_chats(linked, "%s: %s|", part_messages=3)) == [
        (
            *(7, 0, 2, 1, [10, 20, 40], [None, 10, 20]),
            f"user: {thread[0][3]}|user: {thread[1][3]}|assistant: Yes.|",
        ),
        (7, 1, 1, 1, [30], [10], "assistant: Port 80.|"),
        (8, 0, 1, 0, [1], [None], "unknown: Wrong thread.|"),
    ]


def test_handles_nulls_duplicates_and_long_messages(spark):
    long_text = generate_text(0, 90_000)
    edge_cases = [
        *[(None, 0, "user", long_text)] * 2,
        (None, None, "user", f"> {long_text}"),
        (None, 5, "user", None),
        (1, 0, "user", "tied"),
        (1, 0, "assistant", "tied"),
    ]
    linked = link_replies(create_messages_df(spark, edge_cases))
    assert collect_sorted_rows(
        linked, "conv_id", "position", "turn", "text", "parent_position"
    ) == [
        (None, 0, 0, long_text, None),
        (None, 1, 5, "", 0),
        (None, 2, None, "", 0),
        (1, 0, 0, "tied", None),
        (1, 1, 0, "tied", 0),
    ]


def test_empty_input_produces_no_chats(spark):
    assert format_chats(link_replies(create_messages_df(spark, []))).isEmpty()
