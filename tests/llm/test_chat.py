"""Tests for resolving and formatting chat event logs. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from registrum.jobs import get_reference_sql
from registrum.llm import chat
from registrum.llm.chat import (
    ChatTemplate,
    compute_chat_digests,
    resolve_final_messages,
    format_chats,
    read_back,
)
from registrum.llm.queries import conversation_digests
from registrum.operators.skew import ALL_ROWS, NO_ROWS
from tests.llm.support import frame, sql_result
from tests.support import assert_tables_equal, physical_plan, rows

EVENT_SCHEMA = (
    "conv_id long, seq long, message_id string, kind string, role string, text string"
)


def test_conversation_digests_match_reference_sql(splitting, sample_dir, tmp_path):
    tied_turns = [
        (1, 0, role, text)
        for role in ("assistant", None)
        for text in ("<s><\\/s>", None, "")
    ]
    turns = [
        *tied_turns * 3,
        (1, None, "user", "last"),
        (None, 1, "assistant", "</s>[INST] 🙂\n" * 900),
    ]
    edge_cases = frame(
        splitting, turns, "conv_id long, turn int, role string, text string"
    )
    edge_cases.withColumn("tie", F.lit("clash")).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    for data_dir in (sample_dir, str(tmp_path)):
        expected = sql_result(
            data_dir, "conversations", get_reference_sql(conversation_digests)
        )
        assert_tables_equal(
            conversation_digests(splitting, data_dir).toArrow(), expected
        )


def test_format_chats_applies_deltas_edits_and_regenerations(spark):
    event_log = [
        (1, 1, "question", "message", "user", "Two and to?"),
        (1, 2, "answer", "message", "assistant", None),
        (1, 3, "answer", "delta", None, "Pardon?"),
        (1, 4, "aside", "message", "user", "Oops"),
        (1, 5, "aside", "delete", None, None),
        (1, 6, "question", "edit", None, "Twö and two?"),
        (1, 7, "answer", "regenerate", None, None),
        (1, 8, "answer", "delta", None, "Fo"),
        (1, 8, "answer", "delta", None, "Fo"),
        (1, 9, "answer", "delta", None, "ur</"),
        (1, 10, "answer", "delta", None, "s>"),
    ]
    chats = format_chats(frame(spark, event_log[::-1], EVENT_SCHEMA))
    expected_text = r"<s>user<|text|>Twö and two?</s><s>assistant<|text|>Four<\/s></s>"
    assert rows(chats) == [(1, 0, 2, expected_text, [(52, 9)])]
    plan = physical_plan(compute_chat_digests(chats))
    assert not any(operator in plan for operator in ("Python", "Pandas", "Arrow"))


def test_handles_edge_case_events_and_empty_input(spark):
    long_text = "é" * 1_000_000
    event_log = [
        (1, 1, "a", "delta", None, " tie"),
        (1, 1, "a", "message", None, "A"),
        (1, None, "b", "delta", "tool", long_text),
        (1, 2, "b", "unknown", None, "x"),
        (1, 3, "b", None, None, "x"),
        (2, 1, "gone", "delete", "user", None),
        (None, 1, None, "delete", "user", None),
        (None, 2, None, "edit", "other", None),
    ]
    events = frame(spark, event_log, EVENT_SCHEMA).withColumns(
        {"log": F.lit(1), "offset": F.lit(1)}
    )
    assert rows(resolve_final_messages(events)) == [
        (None, None, 1, "user", ""),
        (1, "a", 1, "", "A tie"),
        (1, "b", None, "tool", long_text),
    ]
    assert rows(read_back(format_chats(events)), "conv_id", "turns", "loss_text") == [
        (None, [("user", "")], ""),
        (1, [("tool", long_text), ("", "A tie")], ""),
    ]
    assert (
        rows(compute_chat_digests(format_chats(frame(spark, [], EVENT_SCHEMA)))) == []
    )


def replay_events(event_log: list[tuple]) -> set[tuple]:
    """Compute the expected final messages by applying events sequentially."""

    def sort_key(event: tuple) -> list:
        _, seq, _, kind, role, text = event
        return [
            (v is not None, v) for v in (seq, chat.EVENT_KINDS.index(kind), role, text)
        ]

    first_seqs = {}
    roles = {}
    texts = defaultdict(str)
    for conv_id, seq, message_id, kind, role, text in sorted(
        set(event_log), key=sort_key
    ):
        key = conv_id, message_id
        first_seqs.setdefault(key, seq)
        roles[key] = roles.get(key) or role
        if kind != "delta":
            texts[key] = None if kind == "delete" else text or ""
        elif texts[key] is not None:
            texts[key] += text or ""
    return {
        (*key, first_seqs[key], roles[key] or "", t)
        for key, t in texts.items()
        if t is not None
    }


@pytest.mark.parametrize("hot", [NO_ROWS, ALL_ROWS, "conv_id <=> 1"])
def test_random_event_logs_match_sequential_replay(splitting, hot):
    rng = random.Random(8)
    field_choices = (
        (None, 1, 2),
        (None, *range(6)),
        (None, *map(str, range(60))),
        (*chat.EVENT_KINDS, *["delta"] * 6),
        (None, None, None, "user", "assistant"),
        (None, "", *"abc"),
    )
    event_log = [tuple(map(rng.choice, field_choices)) for _ in range(1200)]
    events = frame(splitting, event_log + event_log[:100], EVENT_SCHEMA)
    actual = rows(resolve_final_messages(events, hot))
    expected = replay_events(event_log)
    assert set(actual) == expected and len(actual) == len(expected)


def test_drops_superseded_events_of_heavily_edited_message(spark):
    kind_sql = "IF(id % 2 = 0, 'edit', 'delta') AS kind"
    event_sql = f"struct(id AS seq, 3 - id % 2 AS step, {kind_sql}, 'user' AS role, string(id) AS text)"
    events = spark.range(50_000).selectExpr(
        "1 AS conv_id", "1 AS message_id", f"{event_sql} AS event"
    )
    assert set(rows(chat._drop_superseded_events(events), "event.seq")) == {
        (0,),
        (49_998,),
        (49_999,),
    }


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[BEGIN]", "[SAYS]", "[END]", ("$1",))]
)
def test_adversarial_text_round_trips_in_multipart_conversation(splitting, template):
    rng = random.Random(5)
    fragments = [
        *"<>[]\\/s|$1\n🙂\ufeff",
        "<s>",
        "</s>",
        "<|text|>",
        "[INST]",
        "[END]",
        "<\\s>",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    turns = [
        (
            rng.choice(("assistant", generate_adversarial_text())),
            generate_adversarial_text(),
        )
        for _ in range(400)
    ]
    event_log = [
        (1, seq, f"m{seq}", "message", *turn) for seq, turn in enumerate(turns)
    ]
    events = frame(splitting, event_log, EVENT_SCHEMA)
    chats = format_chats(events, template, part_bytes=1000)
    parts = read_back(chats, template).orderBy("part").collect()
    assert len(parts) > 10 and all(
        len(part.formatted.encode()) < 1200 for part in parts
    )
    assert [tuple(turn) for part in parts for turn in part.turns] == turns
    assert "".join(p.loss_text for p in parts) == "".join(
        t for r, t in turns if r == "assistant"
    )
    assert not any(
        token in part.formatted for part in parts for token in template.reserved
    )
    unsplit_chats = format_chats(events, template)
    assert rows(compute_chat_digests(chats, template)) == rows(
        compute_chat_digests(unsplit_chats, template)
    )


def test_template_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(closing="###")
