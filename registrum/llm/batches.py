"""Helpers for applying Python functions to size-bounded Arrow batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from registrum.files import HadoopFileSystem
from registrum.scratch import new_scratch_dir

Batches = Iterator[pa.RecordBatch]

# Small enough for the arrays derived from one chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

_shipped_to: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library so Python workers can import it even if it is not installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{new_scratch_dir(spark, 'library')}.zip"
    fs = HadoopFileSystem(spark, zip_path)
    fs.create(zip_path, buffer.getvalue())
    fs.remove_on_exit(zip_path)
    spark.sparkContext.addPyFile(fs.absolute(zip_path))
    _shipped_to.add(spark.sparkContext)


def chunk_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Return (start, stop) indices for chunks of about `CHUNK_BYTES`. Values are never split."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 64
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(values)]
    )


def iter_chunks(batches: Batches, column: str) -> Batches:
    """Split batches into chunks that each hold about `CHUNK_BYTES` of `column`."""
    for batch in batches:
        for start, stop in chunk_bounds(batch[column]):
            yield batch.slice(start, stop - start)


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert Arrow strings to bytes, treating nulls as empty."""
    return [value or b"" for value in values.cast(pa.large_binary()).to_pylist()]


def as_texts(values: pa.Array) -> list[str]:
    """Decode values to Python strings. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return [value.decode(errors="replace") for value in as_bytes(values)]


def packed_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary value, which Spark transfers faster than an array."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffer = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(row_type, len(matrix), [None, buffer]).cast(
        pa.binary()
    )


def as_matrix(values: pa.Array, dtype: DTypeLike) -> np.ndarray:
    """Unpack a non-empty array of `packed_rows` values into a matrix."""
    row_bytes = len(values[0].as_py())
    rows = pa.concat_arrays([values.cast(pa.binary(row_bytes))])
    return np.frombuffer(rows.buffers()[1][: len(rows) * row_bytes], dtype).reshape(
        len(rows), -1
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_chunks(
    df: DataFrame, column: str, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply `func` to each chunk. It returns columns of any length, or no columns to skip it."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, column):
            if columns := list(func(chunk)):
                yield pa.record_batch(columns, schema=arrow_schema)

    return map_batches(df, apply, schema)


def map_rows(
    df: DataFrame, column: str, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over the rows, passing each row's values as positional arguments."""

    def apply(chunk: pa.RecordBatch) -> list:
        input_rows = zip(*(values.to_pylist() for values in chunk.columns))
        return list(
            zip(*(output_row for row in input_rows for output_row in func(*row)))
        )

    return map_chunks(df, column, apply, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[list[str]], Sequence], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `func`, which returns one value for each text in a chunk."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(as_texts(texts[a:b])), arrow_type)
            for a, b in chunk_bounds(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(apply, return_type)
