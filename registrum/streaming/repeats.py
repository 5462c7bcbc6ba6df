"""Stream deduplication with no limit on how late a duplicate can arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.operators.skew import NO_ROWS


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], hot: str = NO_ROWS
) -> DataFrame:
    """Deduplicate a stream by `key`, tracking seen keys in Spark's state store.

    All rows for a key are shuffled to one task. To reduce skew, rows matching the `hot` predicate
    are first deduplicated within each input partition, at the cost of a second state entry.
    """
    if hot != NO_ROWS:
        salted = stream.filter(hot).withColumn("_salt", F.spark_partition_id())
        partially_deduplicated = salted.dropDuplicates([*key, "_salt"]).drop("_salt")
        stream = stream.filter(f"NOT ({hot})").unionByName(partially_deduplicated)
    return stream.dropDuplicates(list(key))
