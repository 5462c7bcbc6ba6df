"""Look up members of an ordered list by position, without collecting the list."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.functions.numbers import sum_modulo_sql
from registrum.operators.joins import lookup_join
from registrum.operators.ranking import with_global_row_number
from registrum.operators.windows import ROW_NUMBER, windowed


class Roster:
    """Ordered lists of distinct members: one per value of `keys`, or one overall without keys."""

    def __init__(
        self, members: DataFrame, order: Sequence[str], keys: Sequence[str] = ()
    ):
        self.keys = list(keys)
        if keys:
            numbered = windowed(members, keys, order, {"position": ROW_NUMBER})
            self.members = numbered.withColumn("position", F.expr("position - 1"))
            self._sizes = members.groupBy(*keys).count()
        else:
            self.members = with_global_row_number(members, order, "position", start=0)
            self._size = self.members.count()

    def with_size(self, df: DataFrame, name: str) -> DataFrame:
        """Add the size of the list that matches each row, or 0 if there is none."""
        if not self.keys:
            return df.withColumn(name, F.expr(f"{self._size}L"))
        df_with_size = lookup_join(
            df, self._sizes.withColumnRenamed("count", name), self.keys
        )
        return df_with_size.withColumn(name, F.expr(f"coalesce({name}, 0)"))

    def at(self, df: DataFrame, position: str, columns: Mapping[str, str]) -> DataFrame:
        """Join the member at a 0-based position. `columns` maps output names to member columns."""
        members = self.members.selectExpr(
            *self.keys,
            "position AS _at",
            *(f"{source} AS {alias}" for alias, source in columns.items()),
        )
        df_with_position = df.withColumn("_at", F.expr(position))
        return df_with_position.join(members, [*self.keys, "_at"], "left").drop("_at")

    def in_turn(
        self, df: DataFrame, terms: list[str], columns: Mapping[str, str]
    ) -> DataFrame:
        """Join the member at the sum of `terms` modulo the list size, or nulls if it is empty."""
        df_with_size = self.with_size(df, "_size")
        return self.at(df_with_size, sum_modulo_sql(terms, "_size"), columns).drop(
            "_size"
        )
