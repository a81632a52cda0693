"""Tests for reconstructing conversations from quoted text alone. All messages and authors are synthetic."""

import random
import textwrap

import pyarrow as pa

from tallyhouse.llm.quotations import link_conversations, format_transcripts
from tallyhouse.storage.scratch import materialize
from tests.comparing import rows, settings
from tests.llm.corpora import generate_text, add_conflicting_columns
from tests.llm.native import assert_native_execution

MESSAGE_SCHEMA = pa.schema(
    {
        "message_id": pa.int64(),
        "sent": pa.int64(),
        "author": pa.string(),
        "text": pa.string(),
    }
)
REWRAPPED_QUOTE = (
    "> How DEEP should tulip\n> bulbs go? And which way\n> up do I plant them"
)
MULTI_TASK_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
THREAD = [
    (
        50,
        1,
        "ana",
        "How deep should tulip bulbs go?\nAnd which way up do I plant them?\n\nThanks!",
    ),
    (40, 2, "bo", f"On Monday, Ana wrote:\n\n{REWRAPPED_QUOTE}\n\nA hand."),
    (
        30,
        3,
        "cy",
        "> And which way up do I plant them?\r\nPointed end up, if 3 > 2.\r\n",
    ),
    (
        20,
        4,
        "ana",
        "Great.\n\nBo wrote:\n> Ana wrote:\n> > How deep should tulip bulbs go?\n>\n> A hand.",
    ),
    (
        10,
        5,
        None,
        ">> Pointed end up, if 3 > 2.\n> This reply was never archived.\nAs Cy wrote:\nup.",
    ),
    (60, 6, "dee", "> Nobody wrote this.\nA new topic."),
]


def create_messages_df(spark, records):
    row_dicts = [dict(zip(MESSAGE_SCHEMA.names, record)) for record in records]
    return add_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(row_dicts, MESSAGE_SCHEMA))
    ).repartition(3)


def test_links_thread_with_nested_rewrapped_and_partial_quotes(spark):
    turns_df = link_conversations(create_messages_df(spark, THREAD))
    assert rows(turns_df.drop("sent", "author")) == [
        (50, 0, 50, None, None, 0, THREAD[0][3]),
        (50, 1, 40, 50, 1, 1, "A hand."),
        (50, 2, 30, 50, 1, 1, "Pointed end up, if 3 > 2."),
        (50, 3, 20, 40, 1, 2, "Great."),
        (50, 4, 10, 30, 2, 2, "As Cy wrote:\nup."),
        (60, 0, 60, None, None, 0, "A new topic."),
    ]
    assert rows(format_transcripts(turns_df, turns_per_part=3, template="%s: %s"))[
        1:
    ] == [
        (50, 1, 2, "ana: Great.\nunknown: As Cy wrote:\nup."),
        (60, 0, 1, "dee: A new topic."),
    ]


def test_falls_back_to_short_lines_when_no_other_quote_matches(spark):
    records = [
        (
            1,
            1,
            "ana",
            "We could plant the bulbs together.\nOn Friday?\nAt ten?\nBring gloves.",
        ),
        (2, 2, "bo", "Does anybody have a ladder to lend?\nBring gloves."),
        (3, 3, "cy", "> On Friday?\nFine."),
        (4, 4, "dee", "> On Friday?\n> At ten?\nToo early."),
        (5, 5, "eve", "> On\n> Friday?\nI am away."),
        (
            6,
            6,
            "cy",
            ">> We could plant the bulbs together.\n> This was never archived.\n> Bring gloves.\nI will.",
        ),
        (7, 7, "bo", "The ladder has to go back.\nOn Friday?"),
        (8, 8, "dee", "> On Friday?\nAny day."),
    ]
    turns_df = link_conversations(create_messages_df(spark, records))
    expected_parents = {1: None, 2: None, 3: 1, 4: 1, 5: 1, 6: 1, 7: None, 8: 7}
    assert dict(rows(turns_df.select("message_id", "parent_id"))) == expected_parents


def test_reconstructs_random_reply_trees(spark):
    rng, records, expected = random.Random(0), [], []
    for message_id in range(300):
        # Build a chain of 40 replies, then add skew: a third of the remaining messages reply to the same parent.
        parent = (
            message_id - 1
            if 0 < message_id <= 40
            else rng.choice([None, 7, rng.randrange(message_id or 1)])
        )
        parent = parent if message_id else None
        body = generate_text(message_id, 12) + "\n\nBest wishes from all of us here"
        quote = (
            ""
            if parent is None
            else textwrap.indent(records[parent][3], "> ", lambda _: True)
        )
        records.append((message_id, message_id, "someone", f"{body}\n{quote}"))
        root, depth = (
            (message_id, 0)
            if parent is None
            else (expected[parent][0], expected[parent][3] + 1)
        )
        expected.append(
            (
                root,
                message_id,
                parent,
                depth,
                body,
                sum(row[0] == root for row in expected),
            )
        )
    with settings(spark, MULTI_TASK_CONF):
        turns_df = link_conversations(create_messages_df(spark, records))
    assert rows(
        turns_df.select(
            "conversation_id", "message_id", "parent_id", "depth", "text", "turn"
        )
    ) == rows(expected)


def test_quote_of_repeated_passage_links_to_latest_preceding_message(spark):
    rng = random.Random(1)
    records = []
    expected = []
    latest_id_by_text = {}
    for sent, message_id in enumerate(rng.sample(range(1000), 200)):
        quote, body = (
            rng.choice(["Thanks", "Thanks", "Agreed", f"Note {sent // 9}"])
            for _ in range(2)
        )
        records.append((message_id, sent, "someone", f"> {quote}\n{body}"))
        expected.append((message_id, latest_id_by_text.get(quote)))
        latest_id_by_text[body] = message_id
    with settings(spark, MULTI_TASK_CONF):
        turns_df = link_conversations(create_messages_df(spark, records))
    assert rows(turns_df.select("message_id", "parent_id")) == rows(expected)


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 60_000, line_words=3)
    records = [
        (1, None, "a", "Hello"),
        (2, 5, "a", "Hello"),
        (3, 5, "a", "> Hello\nTied in time"),
        (3, 5, "a", "> Hello\nTied in time"),
        (3, 9, "a", "A later version"),
        (4, 5, "b", "> Hello\nIn another forum"),
        (5, 6, "a", "> Echo\nEcho"),
        (6, 7, "a", "> From the future"),
        (7, 8, "a", "From the future"),
        (8, 8, None, None),
        (None, 8, "a", "> Hello"),
        (9, 10, "a", long_text),
        (10, 11, "a", textwrap.indent(long_text, ">")),
    ]
    turns_df = link_conversations(create_messages_df(spark, records), forum="author")
    assert rows(turns_df.select("message_id", "parent_id", "text")) == [
        (1, None, "Hello"),
        (2, None, "Hello"),
        (3, 2, "Tied in time"),
        (4, None, "In another forum"),
        (5, None, "Echo"),
        (6, None, ""),
        (7, None, "From the future"),
        (8, None, ""),
        (9, None, long_text),
        (10, 9, ""),
    ]


def test_empty_input_returns_no_turns(spark):
    assert (
        rows(format_transcripts(link_conversations(create_messages_df(spark, []))))
        == []
    )


def test_linking_uses_only_built_in_functions(spark):
    messages_df = materialize(
        create_messages_df(spark, [*THREAD, (70, 7, "bo", "A hand.")])
    )
    assert_native_execution(lambda: format_transcripts(link_conversations(messages_df)))
