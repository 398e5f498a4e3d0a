"""Join a lookup table of any size to a large, possibly skewed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from blotterlake.config import get_broadcast_bytes
from blotterlake.functions.names import quote_identifier
from blotterlake.operators.skew import find_hot_keys
from blotterlake.sources.scratch import checkpoint_rows

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


class Lookup:
    """A lookup table with a small, bounded number of rows per key, checkpointed and measured in one pass.

    A lookup within the broadcast threshold is broadcast, so the large side is not shuffled. A larger one
    uses a sort-merge join, which evaluates the large side only once. If ``weight`` names a lookup column
    holding the large side's row count for each key, hot keys are salted. Otherwise adaptive query
    execution splits any skewed partitions.

    Attributes:
        frame: The checkpointed DataFrame.
        row_count: Its row count. Task retries can cause an overcount, but never an undercount.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        null_keys_match: bool = False,
        weight: str | None = None,
    ):
        observation = Observation()
        total_bytes = F.expr(
            f"coalesce(sum({_ROW_OVERHEAD_BYTES} + {_struct_size_sql('', df.schema)}), 0) AS bytes"
        )
        self.frame = checkpoint_rows(
            df.observe(observation, F.expr("count(*) AS rows"), total_bytes)
        )
        metrics = observation.get
        self.row_count: int = metrics["rows"]
        self._fits_in_memory = metrics["bytes"] <= get_broadcast_bytes(df.sparkSession)
        self._keys = list(keys)
        self._equals = "<=>" if null_keys_match else "="
        self._weight = weight

    def join(
        self, df: DataFrame, how: str = "left", condition: Column | None = None
    ) -> DataFrame:
        """Join the lookup's non-key columns onto ``df``.

        Args:
            df: The large side, with the same key column names as the lookup.
            how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
            condition: An additional join predicate, which may reference columns from both sides.
        """
        condition = F.lit(True) if condition is None else condition
        if self._fits_in_memory:
            return self._join_on(
                self._keys, df, F.broadcast(self.frame), how, condition
            )
        if self._weight is None:
            return self._join_on(
                self._keys, df, self.frame.hint("merge"), how, condition
            )

        hot_keys = checkpoint_rows(
            find_hot_keys(self.frame, self._keys, F.col(self._weight))
        )
        # Salting by partition ID spreads even identical rows and, unlike a random salt, is stable across retries.
        salted = self._salted(
            df, hot_keys, F.expr("spark_partition_id() % coalesce(parts, 1)")
        )
        replicated = self._salted(
            self.frame, hot_keys, F.expr("explode(sequence(0, coalesce(parts, 1) - 1))")
        )
        return self._join_on(
            [*self._keys, "salt"], salted, replicated.hint("merge"), how, condition
        ).drop("salt")

    def _join_on(
        self,
        keys: list[str],
        df: DataFrame,
        lookup: DataFrame,
        how: str,
        condition: Column,
    ) -> DataFrame:
        key_aliases = {key: f"lookup_{key}" for key in keys}
        keys_match = F.expr(
            " AND ".join(
                f"{key} {self._equals} {alias}" for key, alias in key_aliases.items()
            )
        )
        return df.join(
            lookup.withColumnsRenamed(key_aliases), keys_match & condition, how
        ).drop(*key_aliases.values())

    def _salted(self, df: DataFrame, hot_keys: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(hot_keys), F.xxhash64(*self._keys) == F.col("key_hash"), "left"
        )
        return joined.withColumn("salt", salt).drop("key_hash", "parts")


def _struct_size_sql(prefix: str, struct_type: StructType) -> str:
    return " + ".join(
        _value_size_sql(prefix + quote_identifier(field.name), field.dataType)
        for field in struct_type
    )


def _value_size_sql(value_sql: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    match data_type:
        case StructType():
            size_sql = _struct_size_sql(f"{value_sql}.", data_type)
        case ArrayType():
            size_sql = f"aggregate({value_sql}, 0L, (total, item) -> total + {_value_size_sql('item', data_type.elementType)})"
        case StringType() | BinaryType() | MapType():
            size_sql = f"octet_length(string({value_sql}))"
        case _:
            size_sql = "0"
    return f"{_FIELD_BYTES} + coalesce({size_sql}, 0)"
