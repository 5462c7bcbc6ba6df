"""Read CSV folders into DataFrames of lines and write them back.

Three folder layouts are supported:

- Plain: `<kind>.csv`, `<kind>_<number>.csv` or `<kind>/<any name>.csv`. Files of the same kind are
  ordered by name.
- Partitioned: written by `write_raw_lines`. The part files under `kind=<kind>/file=<name>` form
  one logical file.
- Numbered: written by `write_csv_folder`. Each data line is prefixed with its line ID.

In every layout, quoted fields may contain line breaks, each of which is normalized to a line feed.
An export's output folder resolves to the plain folder most recently published in it.
"""

import logging
import re
from collections.abc import Iterable
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrum.files import HadoopFileSystem
from registrum.functions.csv_values import ends_in_quotes_sql
from registrum.functions.literals import literal_sql
from registrum.model.delivery import FILE_KINDS
from registrum.operators.frames import union_all
from registrum.scratch import materialize, new_scratch_dir
from registrum.session import get_hot_key_threshold, shuffle_partitions
from registrum.sources.csv_quotes import join_records
from registrum.sources.csv_records import MIN_LINE_ID, FILE_KEY, Delivery
from registrum.sources.dataset import Dataset, open_tables

log = logging.getLogger(__name__)

NUMBERED_SCHEMA = "value string, file_kind string, file_name string, part bigint"
# In a plain folder, line IDs for the n-th file kind are offset by n times this value.
LINES_PER_KIND = 10**15
# Key in `Store.marks` for the subfolder that contains the exported files.
EXPORTED = "exported_files"

_PIECED_SCHEMA = "value string, kind string, file string"
# Header prefix in the numbered layout, followed by the original file name.
_NUMBER_COLUMN = "_line_id:"
# Line ID suffix that flags the line as a complete record despite an unclosed quote.
_WHOLE = "!"
_NUMBER = "substring_index(line_text, ',', 1)"
_SAFE_NAME = r"\A[A-Za-z0-9][\w .-]{0,150}\z"
_KIND_IN_NAME = rf"/({'|'.join(FILE_KINDS)})(?:_[0-9]+)?\.csv$"
_KIND_IN_FOLDER = rf"/({'|'.join(FILE_KINDS)})/[^/]+$"
_PHYSICAL_FILE = [*FILE_KEY, "part"]


def open_delivery(
    spark: SparkSession, folder: str, kinds: Iterable[str] = FILE_KINDS
) -> Delivery:
    """Load a delivery from the folder's `csv_line` table, falling back to its CSV files.

    CSV files whose names match no file kind are skipped with a warning.
    """
    folder, kinds = str(folder), list(kinds)
    tables = open_tables(spark, folder)
    fs = HadoopFileSystem(spark, folder)
    if isinstance(tables, Dataset) and EXPORTED in tables.store.marks:
        folder = f"{tables.store.root}/{tables.store.marks[EXPORTED]}"
    elif tables.has_delivery:
        return Delivery(tables.nested("csv_line"), kinds)
    if numbered := any(fs.exists(f"{folder}/file_kind={kind}") for kind in FILE_KINDS):
        text = spark.read.schema(NUMBERED_SCHEMA).text(folder, lineSep="\n")
    elif any(fs.exists(f"{folder}/kind={kind}") for kind in FILE_KINDS):
        text = spark.read.schema(_PIECED_SCHEMA).text(folder, lineSep="\n")
    else:
        text = spark.read.text(folder, recursiveFileLookup=True, pathGlobFilter="*.csv")
        for path in sorted(text.inputFiles()):
            if not re.search(f"{_KIND_IN_NAME}|{_KIND_IN_FOLDER}", path):
                log.warning(
                    "%s is ignored, since its name fits no kind of file", unquote(path)
                )
    return read_delivery(
        with_file_metadata(text, fs.absolute(folder)), spark, numbered, kinds
    )


def ensure_csv_folder(spark: SparkSession, data_dir: str) -> str:
    """Return `data_dir`, or export its `csv_line` table, if any, and return that CSV folder."""
    if open_tables(spark, data_dir).has_delivery:
        return write_csv_folder(open_delivery(spark, data_dir))
    return str(data_dir)


def write_csv_folder(delivery: Delivery) -> str:
    """Write a delivery as CSV files to a scratch folder that is deleted on application exit."""
    spark = delivery.lines.sparkSession
    folder = new_scratch_dir(spark, "csv")
    write_parts(split_large_files(delivery), folder, _PHYSICAL_FILE)
    HadoopFileSystem(spark, folder).remove_on_exit(folder)
    return folder


def split_large_files(delivery: Delivery) -> DataFrame:
    """Split files that are too large for one task into parts, repeating the header in each.

    Each line is prefixed with its ID to preserve ordering across parts. A file whose name is not
    path-safe is stored under its header ID, with the original name recorded in the header.
    """
    spark = delivery.lines.sparkSession
    total_lines = delivery.headers.agg(F.sum("file_lines")).first()[0] or 0
    num_parts_sql = f"ceil(file_lines / {max(get_hot_key_threshold(spark), total_lines // shuffle_partitions(spark))})"
    safe_name_sql = (
        f"IF(file_name RLIKE {literal_sql(_SAFE_NAME)}, file_name, '~' || header_id)"
    )
    file_columns = ["file_kind", f"{safe_name_sql} AS file_name", "header_id"]

    def prefix_line_sql(prefix: str, line: str) -> str:
        return f"{prefix} || IF({ends_in_quotes_sql(line)}, '{_WHOLE},', ',') || {line} AS value"

    headers = delivery.headers.selectExpr(
        *file_columns,
        f"explode(sequence(0L, {num_parts_sql} - 1)) AS part",
        "header_id AS line_id",
        prefix_line_sql(f"'{_NUMBER_COLUMN}' || url_encode(file_name)", "header_text"),
    )
    body = delivery.body().selectExpr(
        *file_columns,
        f"pmod(xxhash64(line_id), {num_parts_sql}) AS part",
        "line_id",
        prefix_line_sql("line_id", "line_text"),
    )
    return union_all([headers, body])


def write_parts(parts: DataFrame, folder: str, partition_columns: list[str]) -> None:
    """Write one file per part, header first, partitioned by `partition_columns`."""
    repartitioned = parts.repartition(
        shuffle_partitions(parts.sparkSession), *partition_columns
    )
    ordered = repartitioned.sortWithinPartitions(*partition_columns, "line_id")
    ordered.select(*partition_columns, "value").write.partitionBy(
        *partition_columns
    ).text(folder)


def write_raw_lines(lines: DataFrame, folder: str) -> None:
    """Write lines unmodified in line ID order, splitting large files into part files."""
    sort_columns = "kind", "file", "line_id"
    renamed = lines.selectExpr(
        "file_kind AS kind", "file_name AS file", "line_id", "line_text"
    )
    ordered = renamed.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    ordered.drop("line_id").write.partitionBy("kind", "file").text(folder)


def with_file_metadata(text: DataFrame, folder: str = "") -> DataFrame:
    """Add the file kind, file name and input split to a batch or streaming text DataFrame.

    In the plain layout, the file name is the path relative to `folder`.
    """
    line_columns = F.expr("_metadata.file_block_start AS block"), F.expr(
        "value AS line_text"
    )
    if "file_kind" in text.columns:
        return text.select(*_PHYSICAL_FILE, *line_columns)
    if "kind" in text.columns:
        part_index_sql = "bigint(regexp_extract(_metadata.file_name, '[0-9]+', 0))"
        block_sql = (
            f"shiftleft({part_index_sql}, 40) + _metadata.file_block_start AS block"
        )
        file_columns = "kind AS file_kind", "file AS file_name", "0 AS part"
        return text.selectExpr(*file_columns, block_sql, "value AS line_text")
    kind_from_name, kind_from_folder = (
        F.regexp_extract("_metadata.file_path", pattern, 1)
        for pattern in (_KIND_IN_NAME, _KIND_IN_FOLDER)
    )
    depth = urlsplit(folder).path.rstrip("/").count("/")
    relative_path = F.regexp_replace(
        "_metadata.file_path", rf"\A[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    return text.select(
        F.when(kind_from_name != "", kind_from_name)
        .otherwise(kind_from_folder)
        .alias("file_kind"),
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.lit(0).alias("part"),
        *line_columns,
    )


def read_delivery(
    located: DataFrame, spark: SparkSession, numbered: bool, kinds: list[str]
) -> Delivery:
    """Assign line IDs and merge multiline records for the given file kinds.

    `located` is the output of `with_file_metadata`.
    """
    located = located.filter(F.col("file_kind").isin(kinds))
    has_open_quote = F.expr(ends_in_quotes_sql("line_text"))
    if not numbered:
        return Delivery(
            _read_numbered_lines(located.withColumn("opens", has_open_quote), spark),
            kinds,
        )

    located = located.withColumn(
        "opens", has_open_quote & ~F.expr(_NUMBER).endswith(_WHOLE)
    )
    # These lines already have IDs, so file positions are only needed for multiline records.
    delivery = Delivery(_restore_line_ids(located), kinds)
    if delivery.headers.filter("open_lines > 0").isEmpty():
        return delivery
    return Delivery(
        _restore_line_ids(_read_numbered_lines(located, spark).drop("line_no")), kinds
    )


def _restore_line_ids(lines: DataFrame) -> DataFrame:
    is_header = f"startswith(line_text, '{_NUMBER_COLUMN}')"
    prefix_sql = f"btrim({_NUMBER}, '{_WHOLE}')"
    columns = {
        "line_id": f"IF({is_header}, {MIN_LINE_ID}L, try_cast({prefix_sql} AS bigint))",
        "line_text": "substr(line_text, instr(line_text, ',') + 1)",
        "given_name": f"IF({is_header}, try_url_decode(substring_index({prefix_sql}, ':', -1)), NULL)",
    }
    return lines.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def _read_numbered_lines(located: DataFrame, spark: SparkSession) -> DataFrame:
    """Number lines in a single scan without sorting, so large files stay split across tasks.

    The same pass counts the lines in each file and flags files where a line ends inside a quoted
    field (`opens`). Only flagged files are searched for multiline records.
    """
    indexed = materialize(
        located.withColumn("seen", F.monotonically_increasing_id()), spark
    )
    splits = materialize(_summarize_input_splits(indexed))
    lines = indexed.join(splits, [*_PHYSICAL_FILE, "block"]).selectExpr(
        "last_id - (last_seen - seen) AS line_id",
        "last_id - (last_seen - seen) - file_id AS line_no",
        *(*FILE_KEY, "line_text", "physical_lines", "file_id", "opens", "spans"),
    )
    if splits.filter("spans").isEmpty():
        return lines
    single_line_records = (
        lines.filter("NOT spans").drop("opens").withColumn("line_count", F.expr("1L"))
    )
    return single_line_records.unionByName(join_records(lines.filter("spans")))


def _summarize_input_splits(lines: DataFrame) -> DataFrame:
    """Return one row per input split with its last line ID. Line IDs are offset by `file_id`."""
    running_window = Window.partitionBy("file_kind").orderBy(
        "file_name", "part", "block"
    )
    part_window = Window.partitionBy(*_PHYSICAL_FILE)
    file_window = Window.partitionBy(*FILE_KEY)
    kind_index = F.array_position(F.lit(list(FILE_KINDS)), F.col("file_kind")) - 1
    return (
        lines.groupBy(*_PHYSICAL_FILE, "block")
        .agg(
            *map(
                F.expr,
                ("max(seen) AS last_seen", "count(*) AS size", "max(opens) AS spans"),
            )
        )
        .withColumn(
            "last_id", kind_index * LINES_PER_KIND + F.sum("size").over(running_window)
        )
        .withColumns(
            {
                "file_id": F.expr("min(last_id - size)").over(part_window),
                "spans": F.max("spans").over(part_window),
                "physical_lines": F.sum("size").over(file_window),
            }
        )
    )
