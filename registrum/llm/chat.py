"""Reconstruct chat transcripts from event logs and render them for training in pure Spark SQL.

An event log has the columns `conv_id`, `seq`, `message_id`, `kind`, `role` and `text`. The first
three may be of any orderable type. The event kinds are:

- `message` creates a message, with complete, partial or no text;
- `delta` appends streamed text;
- `edit` replaces the text;
- `regenerate` discards the current response and starts a new one, which later deltas append to;
- `delete` removes the message, unless a later edit or regeneration restores it.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrum.operators.frames import evaluate_once
from registrum.operators.joins import lookup_join
from registrum.operators.skew import NO_ROWS, build_hot_key_predicate
from registrum.operators.windows import (
    ROW_NUMBER,
    WindowFrame,
    WindowAggregate,
    windowed,
)

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `opening`, role, `separator`, text and `closing`.

    Within roles and texts, these markers and the `reserved` strings are escaped with a backslash
    after their first character. Already escaped forms get another backslash, which makes escaping
    reversible and leaves all other text unchanged. Loss is computed on the text of `trained_roles`.
    """

    opening: str = "<s>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {control[:1] for control in self._controls} | {"\\"}
        if any(
            len(c) < 2 or c[0] == "\\" or first_chars & set(c[1:])
            for c in self._controls
        ):
            raise ValueError(
                "a control string's first character must not recur inside any"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    @property
    def _control_head(self) -> str:
        patterns = (
            rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in self._controls
        )
        return f"({'|'.join(patterns)})"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_head, r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"{self._control_head}\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of unescaped (`role`, `text`) structs."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(
                F.substring_index(turn, self.separator, 1), self.opening, -1
            )
            text = F.substring_index(turn, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.closing)), ""), parse_turn
        )


def turns_to_events(turns_df: DataFrame) -> DataFrame:
    """Convert completed turns (`conv_id`, `turn`, `role`, `text`) to one `message` event per row.

    Events are ordered by turn, role and text, with null turns and roles last. Duplicate rows
    become separate messages, and other columns are ignored.
    """
    order_by = [F.asc_nulls_last("role"), F.expr("coalesce(text, '')")]
    turns_df = turns_df.select("conv_id", "turn", "role", "text")
    sort_key = "struct(turn IS NULL AS unplaced, turn, tie)"
    return windowed(
        turns_df, ["conv_id", "turn"], order_by, {"tie": ROW_NUMBER}
    ).selectExpr(
        "conv_id",
        f"{sort_key} AS seq",
        f"{sort_key} AS message_id",
        "'message' AS kind",
        "role",
        "text",
    )


def resolve_final_messages(events_df: DataFrame, hot: str | None = None) -> DataFrame:
    """Reduce events to messages: `conv_id`, `message_id`, `opened` (first `seq`), `role`, `text`.

    Events are partitioned by conversation and message to spread large conversations across tasks.
    Each message's events are sorted by `seq` (nulls first), then by kind in `EVENT_KINDS` order,
    role and text. Events are deduplicated, and those with a null or unknown kind are dropped. Null
    text is treated as empty, the role is the first non-null role (empty if there is none), and
    null IDs are valid grouping keys. Other columns are ignored.

    `hot` is a SQL predicate on `conv_id` that selects hot keys, inferred from a sample by default.
    Their superseded events are dropped before aggregation, so a message collects little more than
    its final text regardless of how often it was edited. This does not affect the result.
    """
    hot = hot or build_hot_key_predicate(events_df, ["conv_id"])
    kind_rank = F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind")).alias("step")
    event = F.struct("seq", kind_rank, "kind", "role", "text").alias("event")
    valid_df = events_df.filter(F.col("kind").isin(*EVENT_KINDS)).select(
        "conv_id", "message_id", event
    )
    if hot != NO_ROWS:
        valid_df = valid_df.filter(f"NOT ({hot})").unionByName(
            _drop_superseded_events(valid_df.filter(hot))
        )
    sorted_events = F.sort_array(F.collect_set("event")).alias("log")
    logs_df = valid_df.groupBy("conv_id", "message_id").agg(sorted_events)
    # Track only the index of the last non-delta event, so the text is concatenated just once.
    active_events_expr = """aggregate(
        log,
        struct(0 AS seen, 0 AS since),
        (state, event) -> struct(
            state.seen + 1 AS seen, IF(event.kind = 'delta', state.since, state.seen) AS since
        ),
        state -> slice(log, state.since + 1, state.seen - state.since)
    )"""
    resolved_df = evaluate_once(
        logs_df, logs_df.columns, {"standing": active_events_expr}
    )
    return resolved_df.filter("standing[0].kind != 'delete'").selectExpr(
        "conv_id",
        "message_id",
        "log[0].seq AS opened",
        "coalesce(get(array_compact(log.role), 0), '') AS role",
        "array_join(standing.text, '') AS text",
    )


def _drop_superseded_events(events_df: DataFrame) -> DataFrame:
    """Keep each message's first event, first role, last non-delta event and subsequent deltas."""
    keyed_df = events_df.selectExpr("struct(conv_id, message_id) AS message", "event")
    boundaries_df = keyed_df.groupBy("message").agg(
        F.expr("min(event) AS earliest"),
        F.expr("min(IF(event.role IS NULL, NULL, event)) AS named"),
        F.expr("max(IF(event.kind = 'delta', NULL, event)) AS afresh"),
    )
    last_reset_df = boundaries_df.selectExpr(
        "message", "struct(afresh.seq, afresh.step) AS start"
    )
    deltas_df = lookup_join(
        keyed_df.filter("event.kind = 'delta' AND event.text != ''"),
        last_reset_df,
        ["message"],
    )
    active_deltas_df = deltas_df.filter("struct(event.seq, event.step) > start").select(
        "message.*", "event"
    )
    boundary_events_expr = (
        "explode(array_compact(array(earliest, named, afresh))) AS event"
    )
    return active_deltas_df.unionByName(
        boundaries_df.selectExpr("message.*", boundary_events_expr)
    )


def format_chats(
    events_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 1 << 22,
) -> DataFrame:
    """Render each conversation in an event log, ordering messages by their first event.

    Returns `conv_id`, `part`, `n_turns`, the `formatted` text and its `loss_spans` (zero-based
    `start` and `length`, in UTF-8 bytes). Parts are numbered from 0. Conversations larger than
    `part_bytes` are split at turn boundaries so that no row or task has to hold a whole one. Text
    is never truncated. Conversations with no remaining messages are omitted, and empty input
    returns no rows. Duplicate and invalid events are handled as in `resolve_final_messages`.
    """
    role, text = (template.escape(F.col(name)) for name in ("role", "text"))
    hot = build_hot_key_predicate(events_df, ["conv_id"])
    turns_df = resolve_final_messages(events_df, hot).select(
        "conv_id",
        "opened",
        "message_id",
        F.concat(F.lit(template.opening), role, F.lit(template.separator)).alias(
            "head"
        ),
        text.alias("body"),
        F.col("role").isin(*template.trained_roles).alias("trained"),
    )
    size_expr = (
        f"octet_length(head) + octet_length(body) + {len(template.closing.encode())}"
    )
    offsets_df = windowed(
        turns_df,
        ["conv_id"],
        ["opened", "message_id"],
        {"offset": WindowAggregate("sum", size_expr, WindowFrame.BEFORE)},
        hot=hot,
    ).fillna({"offset": 0})
    parts_df = offsets_df.groupBy(
        "conv_id", F.expr(f"offset DIV {part_bytes} AS part")
    ).agg(
        F.sort_array(
            F.collect_list(F.struct("offset", "head", "body", "trained"))
        ).alias("turns")
    )
    closing = F.lit(template.closing)
    rendered = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], closing)
    )
    loss_spans_expr = """transform(filter(turns, turn -> turn.trained), turn -> struct(
        int(turn.offset - turns[0].offset) + octet_length(turn.head) AS start,
        octet_length(turn.body) AS length
    ))"""
    return parts_df.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(rendered, "").alias("formatted"),
        F.expr(loss_spans_expr).alias("loss_spans"),
    )


def read_back(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered chats and add the `turns` and `loss_text` that a trainer would see."""
    encoded_df = evaluate_once(
        chats_df, chats_df.columns, {"encoded": "binary(formatted)"}
    )
    span_texts = F.expr(
        "transform(loss_spans, s -> string(substring(encoded, s.start + 1, s.length)))"
    )
    loss_text = F.array_join(
        F.transform(span_texts, lambda text: template.unescape(text)), ""
    )
    parsed_columns = {
        "turns": template.parse(F.col("formatted")),
        "loss_text": loss_text,
    }
    return encoded_df.withColumns(parsed_columns).drop("encoded")


def compute_chat_digests(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute sizes and SHA-256 digests of each parsed conversation, for auditing.

    `turns_sha256` hashes the role, newline, text and newline of every turn, and `loss_sha256` the
    unescaped text in the loss spans. SHA-256 digests of separate parts cannot be combined, so
    unlike rendering, this collects all parts of a conversation into one row.
    """
    transcript_expr = (
        "array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')"
    )
    parts_df = read_back(chats_df, template).selectExpr(
        "conv_id",
        "size(turns) AS n_turns",
        "length(formatted) AS chars",
        f"struct(part, {transcript_expr} AS listing, loss_text) AS found",
    )
    conversations_df = parts_df.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list("found")).alias("found"),
    )
    return conversations_df.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(found.listing, ''), 256) AS turns_sha256",
        "bigint(length(array_join(found.loss_text, ''))) AS loss_chars",
        "sha2(array_join(found.loss_text, ''), 256) AS loss_sha256",
        "formatted_chars",
    )
