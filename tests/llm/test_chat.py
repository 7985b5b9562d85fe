"""Tests for chat event replay and formatting. All conversations are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from castline.llm import chat
from tests.llm.support import EDGE_CASE_TEXTS, make_dataframe, with_conflicting_columns

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [
    chat.ChatTemplate(),
    chat.ChatTemplate("<|start|>", "<|says|>", "<|end|>", ("$$1", "(.*)")),
]


def test_replay_applies_deltas_edits_regenerations_and_deletions(spark):
    events = [
        (1, 0, 10, 1, "message", "user", "Helo"),
        (1, 0, 10, 9, "edit", None, "Hello"),
        (1, 1, 11, 2, "message", "assistant", None),
        (1, 1, 11, 3, "delta", None, "First"),
        (1, 1, 11, 10, "regenerate", None, ""),
        (1, 1, 11, 11, "delta", None, "ha"),
        (1, 1, 11, 12, "delta", None, "ha"),
        (1, 1, 11, 13, "delta", None, " again"),
        (1, 1, 11, 14, "typing", None, "ignored"),
        (1, 2, 12, 15, "message", "user", "Forget this"),
        (1, 2, 12, 16, "delete", None, None),
        (1, 3, 13, None, "delta", None, "no "),
        (1, 3, 13, 17, "delta", "tool", "start"),
        (None, None, None, 5, "edit", None, "a"),
        (None, None, None, 5, "edit", None, "b"),
        (None, None, None, 5, "delta", None, "c"),
        (None, None, None, 6, None, None, "ignored"),
    ]
    delivered_events = random.Random(0).sample(events * 2, 2 * len(events))
    messages_df = chat.replay_events(
        with_conflicting_columns(
            make_dataframe(spark, delivered_events, EVENTS_SCHEMA),
            "part",
            "is_live",
            "restart",
        )
    )
    assert set(messages_df.drop("part").collect()) == {
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "haha again"),
        (1, 3, "tool", "no start"),
        (None, None, "", "bc"),
    }
    assert messages_df.count() == 4


@pytest.mark.parametrize(
    ("loss_on_closing", "masked"), [(False, "é<\\/s>"), (True, "é<\\/s></s>")]
)
def test_format_chats_renders_text_and_loss_mask(spark, loss_on_closing, masked):
    turns_df = make_dataframe(
        spark, [(1, 1, "assistant", "é</s>"), (1, 0, "user", "🙂\\")], TURNS_SCHEMA
    )
    (row,) = chat.format_chats(
        chat.turns_to_events(turns_df), loss_on_closing=loss_on_closing
    ).collect()
    assert (
        row.formatted == "[INST]user[/INST]🙂\\\\</s>[INST]assistant[/INST]é<\\/s></s>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == [masked]


@pytest.mark.parametrize("template", TEMPLATES)
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *"".join(template.controls),
        "\\",
        "\\\\",
        "\n",
        "$1",
        " ",
        "a",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(400)),
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        "x" + template.separator,
        template.closing,
    ]
    turns = [
        (
            rng.choice([None, *range(9)]),
            rng.choice([None, *range(-5, 40)]),
            rng.choice(roles),
            t,
        )
        for t in texts
    ]
    turns += [
        *turns[:20],
        (20, 0, "assistant", "a"),
        (21, None, "user", "a"),
        (22, 0, "", ""),
        (22, None, "", ""),
    ]

    expected = []
    for conv_id in {turn[0] for turn in turns}:
        conv_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for c, turn, role, text in turns
            if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in conv_turns)
        loss_text = "".join(
            text for _, _, role, text in conv_turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(loss_text), digests[1])
        )

    events_df = chat.turns_to_events(
        with_conflicting_columns(
            make_dataframe(spark, turns, TURNS_SCHEMA), "seq", "kind", "message_id"
        )
    )
    parts_df = chat.format_chats(events_df, template, turns_per_part=8)
    assert set(
        chat.compute_round_trip_digests(parts_df, template)
        .drop("formatted_chars")
        .collect()
    ) == set(expected)
    formatted_text = "".join(row.formatted for row in parts_df.collect())
    assert list(map(formatted_text.count, template.controls)) == [len(turns)] * 3 + [
        0
    ] * len(template.reserved)


def test_large_conversation_is_formatted_in_bounded_parts_with_one_text_shuffle(
    spark, capsys
):
    turns_df = make_dataframe(
        spark, [(7, turn, "assistant", "more") for turn in range(20_000)], TURNS_SCHEMA
    )
    parts_df = chat.format_chats(chat.turns_to_events(turns_df), turns_per_part=500)
    parts_df.explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"Exchange\nInput.*(?:text|tail|formatted)#", plan)) == 1
    assert not re.search("EvalPython|InArrow|InPandas", plan)
    assert [(len(row.loss_spans), row.is_whole) for row in parts_df.collect()] == [
        (500, False)
    ] * 40


def test_empty_event_log_returns_no_conversations(spark):
    assert (
        chat.compute_round_trip_digests(
            chat.format_chats(make_dataframe(spark, [], EVENTS_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize("closing", ["\n", "a\\b", "[INST]", "x[INST]", "##", "]end"])
def test_rejects_ambiguous_templates(closing):
    with pytest.raises(ValueError, match="control strings"):
        chat.ChatTemplate(closing=closing)
