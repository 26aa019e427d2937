"""All chat turns in these tests are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from meterflow.llm import chat, queries
from tests.helpers import make_df, physical_plan
from tests.llm.texts import sort_by_id

EVENTS_SCHEMA = "conv_id long, turn long, message_id int, seq long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_applies_deltas_edits_regenerations_and_deletes(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 1, 0, 2, "delta", "assistant", "Wrong "),
        (1, 1, 0, 3, "delta", None, "answer"),
        (1, 0, 0, 4, "edit", None, "Hello"),
        (1, 1, 0, 5, "regenerate", None, None),
        (1, 1, 0, 7, "delta", None, "s> 😀"),
        (1, 1, 0, 6, "delta", None, "Hi </"),
        (1, 1, 0, 6, "delta", None, "Hi </"),
        (1, 2, 0, 8, "message", "user", "Oops"),
        (1, 2, 0, 9, "delete", None, None),
        (1, 2, 0, 10, "delta", None, "late"),
        (1, 1, 0, 11, "rating", None, "good"),
    ]
    events_df = make_df(spark, EVENTS_SCHEMA, events).withColumns(
        {name: F.lit("mine") for name in ("part", "stretch", "start")}
    )
    formatted_df = chat.format_chats(events_df)
    plan = physical_plan(formatted_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    transcript = "<s>user<|message|>Hello</s><s>assistant<|message|>Hi <\\/s> 😀</s>"
    assert formatted_df.collect() == [(1, 0, transcript, [(50, 10)])]


def test_chunked_reconstruction_matches_sequential_replay(spark, either_plan):
    rng, events, messages = random.Random(0), [], {}
    for seq in (None, *range(-20, 900)):
        key = (
            rng.choice([1, 1, 1, 2, None]),
            rng.choice([0, 1, 2, 3, None]),
            rng.randrange(2),
        )
        kind, text = rng.choice(
            [*["delta"] * 16, *chat.RESET_EVENT_TYPES, None]
        ), rng.choice(["a", "b ", "<s", None])
        role = rng.choice(["user", "assistant", None, None])
        events.append((*key, seq, kind, role, text))
        if kind:
            prev_role, prev_text, deleted = messages.get(key, ("", "", False))
            new_state = (
                (prev_text + (text or ""), deleted)
                if kind == "delta"
                else (text or "", kind == "delete")
            )
            messages[key] = (role or prev_role, *new_state)
    events_df = make_df(
        spark, EVENTS_SCHEMA, rng.sample(events, len(events)) + events[:100]
    )
    expected = {
        (*key, role, text)
        for key, (role, text, deleted) in messages.items()
        if not deleted
    }
    actual = chat.reconstruct_messages(events_df, stretch_events=64).collect()
    assert len(actual) == len(expected) and set(map(tuple, actual)) == expected


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    template = chat.ChatTemplate()
    rng = random.Random(1)
    fragments = [*template.controls, "<", "[", "\\", "/s>", "s>", "INST]", "$1", "\n"]
    texts = [
        "a < b[0] \\n",
        *("".join(rng.choices(fragments, k=7)) for _ in range(3000)),
    ]
    escaped_col = template.escape(F.col("text"))
    rows = (
        make_df(spark, "text string", zip(texts))
        .select(escaped_col, template.unescape(escaped_col))
        .collect()
    )
    assert rows[0][0] == texts[0] and [restored for _, restored in rows] == texts
    assert not any(
        control in escaped for escaped, _ in rows for control in template.controls
    )


@pytest.mark.parametrize("closing", ["", "<a<b>", "\\n", "<s>>"])
def test_rejects_ambiguous_template(closing):
    with pytest.raises(ValueError):
        chat.ChatTemplate(closing=closing)


def test_edge_case_turns_round_trip_through_transcript_parts(spark, either_plan):
    conversations = {
        1: [(n, "assistant" if n % 2 else "user", f"turn {n}") for n in range(-3, 120)],
        2: [
            (0, None, "who"),
            *[(1, "assistant", "same")] * 2,
            (1, "user", None),
            (None, "user", "z"),
        ],
        3: [
            (0, "</s><|message|>", "</s>[INST] ok [/INST]"),
            (1, "assistant", "é😀</s>\\" * 40_000),
        ],
        4: [(0, "assistant", "<"), (1, "assistant", "\\/s>"), (2, "assistant", "")],
        None: [(0, "", "")],
    }
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in reversed(turns)
        ],
    )
    parts_df = chat.format_chats(chat.turns_to_events(turns_df), part_turns=16)
    assert parts_df.filter("conv_id = 1").count() == 9

    def build_expected_row(conv_id, turns):
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        serialized_turns = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in turns
        )
        return (
            conv_id,
            len(turns),
            digest(serialized_turns),
            len(assistant_text),
            digest(assistant_text),
        )

    actual = sort_by_id(queries.transcript_digests(parts_df).collect())
    assert [row[:5] for row in actual] == [
        build_expected_row(conv_id, turns) for conv_id, turns in conversations.items()
    ]
    assert actual[-1][5] == len("<s><|message|></s>")


def test_empty_event_log_returns_no_rows(spark):
    assert chat.format_chats(make_df(spark, EVENTS_SCHEMA, [])).collect() == []
