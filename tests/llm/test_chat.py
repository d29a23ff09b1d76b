"""Tests for chat event compaction and rendering. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from gigboard.llm.chat import ChatTemplate, compact_events, render_conversations
from tests.helpers import assert_same_rows, rows_of
from tests.llm.helpers import table

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
MESSAGES_SCHEMA = "conv_id long, turn long, message_id long, role string, text string"
TEMPLATE = ChatTemplate()


def test_compacts_out_of_order_events_into_final_messages(spark):
    histories = {
        "Hello there": [
            ("message", "He"),
            ("delta", "l"),
            ("delta", "l"),
            ("delta", None),
            ("delta", "o there"),
        ],
        "fixed!": [
            ("message", "tpyo"),
            ("delta", "s"),
            ("edit", "fixed"),
            ("delta", "!"),
        ],
        "third": [
            ("message", "first"),
            ("regenerate", None),
            ("delta", "2"),
            ("regenerate", ""),
            ("delta", "third"),
        ],
        "back": [
            ("message", "gone"),
            ("delete", None),
            ("message", "back"),
            ("typing", "?"),
            (None, "?"),
        ],
        "no opening": [("delta", "no "), ("delta", "opening")],
        "": [("message", "secret"), ("edit", None)],
        "x" * 20_000: [("delta", "x")] * 20_000,
        None: [("message", "gone"), ("delete", None), ("delta", "late")],
    }
    events = [
        (1, turn, 0, seq * 10 + turn, kind, "user" if seq == 0 else None, text, "clash")
        for turn, history in enumerate(histories.values())
        for seq, (kind, text) in enumerate(history)
    ] * 2
    events += [
        (None, None, None, seq, kind, None, text)
        for seq, kind, text in [(None, "delta", "b"), (None, "edit", "a")]
    ]
    random.Random(0).shuffle(events)
    expected = [
        (1, turn, 0, "user", text)
        for turn, text in enumerate(histories)
        if text is not None
    ]
    assert_same_rows(
        compact_events(table(spark, f"{EVENTS_SCHEMA}, step string", events)),
        [*expected, (*[None] * 4, "ab")],
    )


def test_renders_expected_text_and_loss_spans(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "a < b & [c]"),
        ("assistant", "🎷</s>"),
        ("tool", None),
        (None, "?"),
    ]
    messages_df = table(
        spark,
        f"{MESSAGES_SCHEMA}, part string",
        [(1, turn, 0, *message) for turn, message in enumerate(turns)][::-1],
    )
    prefix = "<s>[SYSTEM]Be brief.[/SYSTEM][INST]a < b & [c][/INST][REPLY]"
    reply = "🎷&lt;/s>"
    text = f"{prefix}{reply}</s>[ROLE]tool[TEXT][/ROLE][ROLE][TEXT]?[/ROLE]"
    assert rows_of(render_conversations(messages_df, TEMPLATE)) == [
        (1, 0, text, ((len(prefix), len(prefix + reply)),))
    ]


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *TEMPLATE.controls,
        *"<[&;/s>]\n\r\\$é🎷",
        "&lt;",
        "&amp;",
        "&lsqb;",
        "amp;",
        "lt;",
        "INST]",
        "/s>",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice([*TEMPLATE.roles, random_text()]), random_text())
            for _ in range(6)
        ]
        for _ in range(500)
    ]
    chats.append([("assistant", "</s>" * 100_000)])
    messages = [
        (i, turn, 0, *message)
        for i, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    result_df = render_conversations(
        table(spark, MESSAGES_SCHEMA, messages), TEMPLATE
    ).select(
        "conv_id",
        TEMPLATE.parse(col("formatted")),
        TEMPLATE.trained_texts(col("formatted"), col("loss_spans")),
    )
    expected = [
        (i, chat, [text for role, text in chat if role == "assistant"])
        for i, chat in enumerate(chats)
    ]
    assert_same_rows(result_df, expected)


def test_splits_long_conversation_into_parts(spark):
    messages = [
        (None, turn, -i, "user", str(i)) for i, turn in enumerate([0, 1, 1, 2, None])
    ]
    result_df = render_conversations(
        table(spark, MESSAGES_SCHEMA, messages), TEMPLATE, turns_per_part=2
    )
    texts = TEMPLATE.parse(col("formatted"))["text"]
    assert_same_rows(
        result_df.select("part", texts), [(0, ["0", "2", "1"]), (1, ["3"]), (2, ["4"])]
    )


def test_rendered_text_is_independent_of_turn_numbering(spark):
    numberings = [(0, 1), (255, 256), (-5, 10**12), range(100, 700)]
    exchange = [("user", "hi"), ("assistant", "yo")]
    messages = [
        (i, turn, 0, *exchange[n % 2])
        for i, turns in enumerate(numberings)
        for n, turn in enumerate(turns)
    ]
    actual = sorted(
        rows_of(render_conversations(table(spark, MESSAGES_SCHEMA, messages), TEMPLATE))
    )
    text = "[INST]hi[/INST][REPLY]yo</s>"
    assert actual[:3] == [(i, 0, f"<s>{text}", ((25, 27),)) for i in range(3)]
    assert "".join(part for _, _, part, _ in actual[3:]) == f"<s>{text * 300}"
    assert [
        part[start:end] for _, _, part, spans in actual[3:] for start, end in spans
    ] == ["yo"] * 300


def test_empty_table(spark):
    assert render_conversations(
        compact_events(table(spark, EVENTS_SCHEMA, [])), TEMPLATE
    ).isEmpty()


def test_rejects_template_with_unescapable_control_strings():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(begin="### ")
