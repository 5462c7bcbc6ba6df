"""Handle data skew by detecting hot keys and processing them with a separate plan."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.session import get_hot_key_threshold

ALL_ROWS = "true"
NO_ROWS = "false"

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 200
# With more hot keys than this, all rows are treated as hot.
_MAX_HOT_KEYS = 1000


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> str:
    """Sample `df` and build a SQL predicate matching keys with too many rows for one task.

    The predicate affects only the plan, never the result, so false positives and negatives are safe.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    key_hash_sql = f"xxhash64({', '.join(keys)})"
    sample_counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(F.expr(key_hash_sql)).count()
    )
    hot_keys = sample_counts.filter(f"count > {threshold * fraction}").take(
        _MAX_HOT_KEYS + 1
    )
    if len(hot_keys) > _MAX_HOT_KEYS:
        return ALL_ROWS
    return (
        f"{key_hash_sql} IN ({', '.join(f'{key}L' for key, _ in hot_keys)})"
        if hot_keys
        else NO_ROWS
    )


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, str], DataFrame],
    hot: str | None = None,
) -> DataFrame:
    """Apply a chain of distincts, aggregates and windows that all group by at least `keys`.

    Rows with regular keys are shuffled once, and every step reuses that partitioning. Rows with hot
    keys are not repartitioned up front: each step pre-aggregates and shuffles on its own finer keys.
    `transform` receives a subset of the rows and its `hot` predicate, to pass on to any window.
    """
    hot = hot or build_hot_key_predicate(df, keys)
    regular_df = transform(df.filter(f"NOT ({hot})").repartition(*keys), NO_ROWS)
    if hot == NO_ROWS:
        return regular_df
    return regular_df.unionByName(transform(df.filter(hot), ALL_ROWS))
