"""Exact money totals, rates and means, and deterministic pseudo-random numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def _quotient_sql(dividend: str, divisor: str) -> str:
    """Divide integers to two decimal places, rounding half away from zero, without using floats."""
    rounding_offset = f"IF(({dividend}) < 0, -({divisor}), {divisor})"
    return f"((200L * ({dividend}) + {rounding_offset}) div nullif(2L * ({divisor}), 0)) * 0.01"


def percentage(part: str, total: str, if_empty: int | None = None) -> Column:
    """Return `part` as a percentage of `total`, or `if_empty` if `total` is 0 or either is null."""
    rate = _quotient_sql(f"100L * ({part})", total)
    if if_empty is not None:
        rate = f"coalesce({rate}, {if_empty})"
    return F.expr(f"CAST({rate} AS decimal(5,2))")


def exact_mean(total: str, count: str) -> Column:
    """Return the mean of integer scores to two decimal places, or null if `count` is 0."""
    return F.expr(f"CAST({_quotient_sql(total, count)} AS decimal(7,2))")


def money_total(amount: str, where: str | None = None) -> Column:
    """Aggregate the non-null amounts into an exact sum, or 0 if there are none."""
    filtered_amount = f"IF({where}, {amount}, NULL)" if where else amount
    return money_or_zero(f"sum({filtered_amount})")


def money_or_zero(total: str) -> Column:
    """Cast a money total to the decimal type used in reports, replacing null with 0."""
    return F.expr(f"CAST(coalesce({total}, 0) AS decimal(20,2))")


def seeded_hash_sql(seed: int, *key_columns: str) -> str:
    """Hash the seed and the row's key into a pseudo-random 64-bit integer.

    Unlike `rand`, the result is deterministic across repartitioning and task retries.
    """
    return f"xxhash64({int(seed)}L, {', '.join(key_columns)})"


def sum_modulo_sql(terms: list[str], size: str) -> str:
    """Return the non-negative sum modulo `size`, avoiding 64-bit overflow; null if `size` is 0."""
    divisor = f"nullif({size}, 0)"
    return (
        f"pmod({' + '.join(f'pmod({term}, {divisor})' for term in terms)}, {divisor})"
    )
