"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import as_tuples

TEXT_SCHEMA = "doc_id long, text string"
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with multiple partitions from the given rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def untidy(
    spark: SparkSession, texts: Sequence[str | None], *conflicting_columns: str
) -> DataFrame:
    """Create documents with ids from 0, plus dirty rows and columns that must not affect results.

    Adds a row with a null id, an exact duplicate, and a row with a duplicate id and null text.
    """
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0]), (1, None)]
    return frame(spark, rows).withColumns(
        {name: F.lit("clash") for name in conflicting_columns}
    )


def random_text(rng: random.Random, word_count: int) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    tokens, is_sentence_start = [], True
    for position in range(1, word_count + 1):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 3, 4))))
        separator = rng.choice(
            [" "] * 16 + [", ", ". ", rng.choice((". ", ". ", ".\n"))]
        )
        tokens.append(
            (word.title() if is_sentence_start else word)
            + ("." if position == word_count else separator)
        )
        is_sentence_start = separator.startswith(".")
    return "".join(tokens)


def sample_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a sample table as tuples."""
    return as_tuples(pq.read_table(f"{data_dir}/{name}.parquet").select(columns))


def sql_result(data_dir: str, table_name: str, sql: str) -> pa.Table:
    """Run a DuckDB query against one table in a data directory."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
        return connection.sql(sql).to_arrow_table()
