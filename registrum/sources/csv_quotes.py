"""Detect multiline CSV records without scanning files sequentially.

A quoted field ends at the next unescaped quote, which may be on a later line. If that quote is
missing, the field exceeds the size limit, or the quote is not followed by a comma or end of line,
the record's first line becomes its own record and parsing resumes on the next line. A stray quote
therefore corrupts only one record, and row size is bounded regardless of file size.

Each line with an unescaped quote is parsed twice: as the start of a record and as the continuation
of an open field. The second parse determines where a record already in progress would end and
whether it would be well-formed. The final step selects which well-formed candidates are actual
records, since a line inside one record can look like the start of another.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.functions import csv_values as values
from registrum.operators.frames import evaluate_once
from registrum.operators.skew import build_hot_key_predicate
from registrum.operators.windows import (
    ROW_NUMBER,
    WindowFrame,
    WindowAggregate,
    windowed,
)
from registrum.scratch import materialize, release

# After a stray quote, every subsequent line could close one field and open another. Records that
# span more than this many code points are also treated as malformed.
MAX_SPANNED_CHARS = 1 << 24


def join_records(lines: DataFrame) -> DataFrame:
    """Merge each record's lines into one row with its first `line_id` and its `line_count`.

    Input lines must have consecutive IDs within each `file_id`, and an `opens` flag indicating
    whether the line, parsed as the start of a record, ends inside a quoted field.
    """
    spans = find_multiline_records(lines)
    span_lines = spans.selectExpr(
        "first_line", "explode(sequence(first_line, last_line)) AS line_id"
    )
    span_lines = materialize(span_lines)
    release(spans)

    sorted_lines_sql = "sort_array(collect_list(struct(line_id, line_text))).line_text"
    metadata_columns = [
        column for column in lines.columns if column not in ("line_text", "opens")
    ]
    multiline_records = (
        lines.join(span_lines, "line_id")
        .groupBy("first_line")
        .agg(
            *(F.min(column).alias(column) for column in metadata_columns),
            F.expr(
                rf"replace(array_join({sorted_lines_sql}, '\n'), '\r\n', '\n') AS line_text"
            ),
            F.expr("count(*) AS line_count"),
        )
    )
    single_line_records = lines.join(span_lines, "line_id", "left_anti").withColumn(
        "line_count", F.expr("1L")
    )
    return materialize(
        single_line_records.drop("opens").unionByName(
            multiline_records.drop("first_line")
        )
    )


def find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return each multiline record's `first_line` and `last_line` without shuffling line text."""
    quoted_lines = _parse_quoted_lines(lines)
    candidates = _find_candidate_starts(quoted_lines)
    spans = materialize(_resolve_ambiguous_starts(candidates))
    release(quoted_lines, candidates)
    return spans


def _make_running_aggregator(rows: DataFrame) -> Callable[..., DataFrame]:
    """Return a function that computes running aggregates per file, slicing skewed files."""
    return partial(
        windowed, keys=["file_id"], hot=build_hot_key_predicate(rows, ["file_id"])
    )


def _parse_quoted_lines(lines: DataFrame) -> DataFrame:
    """Parse each line with an unescaped quote as both a continuation and a record start.

    As a continuation, `closes_at` is the offset where the open field closes. The record then ends
    on this line (`ends`), opens another field (`reopens_at`), or is malformed. As a record start,
    `opens_at` is the offset of the field left open, if any. Offsets are in code points.
    """
    continuation_sql = """concat('"', line_text)"""
    parse_exprs = {
        "chars": "length(line_text)",
        "head": values.length_before_closing_quote_sql("line_text"),
        "ends": f"""contains(line_text, '"') AND {values.quoting_error_sql(continuation_sql)} IS NULL""",
        "reopened": f"""IF(contains(line_text, '"'), {values.open_field_length_sql(continuation_sql)}, NULL)""",
        "opened": f"IF(opens, {values.open_field_length_sql('line_text')}, NULL)",
    }
    parsed = materialize(evaluate_once(lines, ["file_id", "line_id"], parse_exprs))
    offset_measures = {"line_end": WindowAggregate("sum", "chars + 1")}
    with_offsets = _make_running_aggregator(parsed)(
        parsed, order=["line_id"], measures=offset_measures
    )
    quoted_lines = materialize(
        with_offsets.filter("head < chars").selectExpr(
            "file_id",
            "line_id",
            "ends",
            "line_end - chars + head AS closes_at",
            "line_end - reopened AS reopens_at",
            "line_end - opened AS opens_at",
        )
    )
    release(parsed)
    return quoted_lines


def _find_candidate_starts(quoted_lines: DataFrame) -> DataFrame:
    """Find lines that could start a well-formed multiline record, grouped by its `last_line`.

    The first candidate is ambiguous (`doubtful`) if it could also end a preceding record. Any other
    candidate either starts a record or falls inside one with the same end, so only the earliest
    of those is kept (`sure`).
    """
    aggregate_backward = partial(
        _make_running_aggregator(quoted_lines), order=[F.desc("line_id")]
    )

    def within_limit_sql(start: str) -> str:
        return f"next_close - {start} <= {values.MAX_QUOTED_CHARS}"

    stop_sql = (
        f"IF({within_limit_sql('reopens_at')}, NULL, struct(line_id, ends, closes_at))"
    )
    with_next_close = aggregate_backward(
        quoted_lines,
        measures={
            "next_close": WindowAggregate("min", "closes_at", WindowFrame.BEFORE)
        },
    )
    with_stop = aggregate_backward(
        with_next_close,
        measures={"stop": WindowAggregate("min", stop_sql, WindowFrame.BEFORE)},
    )
    return materialize(
        with_stop.filter(f"{within_limit_sql('opens_at')} AND stop.ends")
        .filter(f"stop.closes_at - opens_at <= {MAX_SPANNED_CHARS}")
        .groupBy("file_id", F.expr("stop.line_id AS last_line"))
        .agg(
            F.expr("min(IF(ends, line_id, NULL)) AS doubtful"),
            F.expr("min(IF(ends, NULL, line_id)) AS sure"),
        )
    )


def _resolve_ambiguous_starts(candidates: DataFrame) -> DataFrame:
    """Accept each ambiguous start unless an accepted record already ends on that line.

    In a chain of candidates with only ambiguous starts, every second one is accepted, counting from
    the last unconditionally accepted record.
    """
    aggregate_forward = partial(
        _make_running_aggregator(candidates), order=["last_line"]
    )
    previous_end = WindowAggregate("max", "last_line", WindowFrame.BEFORE)
    ranked = aggregate_forward(
        candidates, measures={"place": ROW_NUMBER, "end_before": previous_end}
    )
    anchor_rank_sql = "IF(doubtful = end_before AND sure IS NULL, NULL, place)"
    overlaps_previous = "doubtful = end_before AND (place - last_certain) % 2 = 1"
    return (
        aggregate_forward(
            ranked,
            measures={
                "last_certain": WindowAggregate(
                    "max", anchor_rank_sql, WindowFrame.BEFORE
                )
            },
        )
        .selectExpr(
            f"IF({overlaps_previous}, sure, coalesce(doubtful, sure)) AS first_line",
            "last_line",
        )
        .filter("first_line IS NOT NULL")
    )
