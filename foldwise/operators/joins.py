"""Skew-tolerant many-to-one joins for enriching rows with per-group statistics."""

import itertools
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from foldwise.functions.expressions import quoted
from foldwise.runtime import get_broadcast_threshold, materialise, get_parallelism

BROADCAST_BYTES = 32 << 20
# Maximum number of keys to salt per join, and target number of rows per salt value.
HOT_KEYS, ROWS_PER_SALT = 4096, 64


def temp_column_names(*frames: DataFrame) -> Iterator[str]:
    """Generate temporary column names that do not collide with any column in ``frames``."""
    existing_names = {name.lower() for frame in frames for name in frame.columns}
    return (f"_key{i}" for i in itertools.count() if f"_key{i}" not in existing_names)


def skew_join(
    frame: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``frame`` on potentially skewed keys, using null-safe equality.

    Unless ``lookup`` is broadcast, adaptive query execution (AQE) splits the skewed partitions. This requires both
    sides to come directly from a shuffle. A plain join to an aggregate on the same keys prevents that, while a
    null-safe join guarantees it.
    """
    aliases = dict(zip(keys, temp_column_names(frame, lookup)))
    join_condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in aliases.items())
    )
    return frame.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(
    frame: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_column: str,
    hash_expr: str,
    how: str = "inner",
    crowds: DataFrame | None = None,
) -> DataFrame:
    """Run a salted ``skew_join`` against a materialised lookup table.

    ``count_column`` holds the approximate row count per key and is read from ``crowds`` if given, otherwise from
    ``lookup``. Rows with hot keys are distributed across tasks by hashing the SQL expression ``hash_expr``, whether
    or not AQE is enabled. Only the bounded list of hot keys is broadcast.
    """
    num_salts, salt = itertools.islice(temp_column_names(frame, lookup), 2)
    skewed_keys = (lookup if crowds is None else crowds).filter(
        f"{quoted(count_column)} > {ROWS_PER_SALT}"
    )
    skewed_keys = skewed_keys.orderBy(F.desc(quoted(count_column)), *map(quoted, keys))
    num_salts_expr = f"least(ceil({quoted(count_column)} / {ROWS_PER_SALT}), {4 * get_parallelism(frame.sparkSession)})"
    hot_keys = F.broadcast(
        skewed_keys.limit(HOT_KEYS).selectExpr(
            *map(quoted, keys), f"{num_salts_expr} AS {num_salts}"
        )
    )

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        return (
            skew_join(side, hot_keys, keys, "left")
            .withColumn(salt, F.expr(salt_expr))
            .drop(num_salts)
        )

    salted = add_salt(
        frame, f"if({num_salts} IS NULL, 0L, pmod(xxhash64({hash_expr}), {num_salts}))"
    )
    replicated = add_salt(
        lookup, f"explode(sequence(0L, coalesce({num_salts}, 1) - 1))"
    )
    return skew_join(salted, replicated, [*keys, salt], how).drop(salt)


def hot_key_join(
    frame: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: Sequence,
    how: str = "inner",
) -> DataFrame:
    """Run ``skew_join``, salting null keys and ``hot_keys`` by input partition id so their rows stay distributed.

    These keys need not exist in ``lookup``, and their rows may be exact duplicates.
    """
    salt = next(temp_column_names(frame, lookup))
    num_salts = get_parallelism(frame.sparkSession)
    is_hot = F.col(quoted(key)).isNull() | F.col(quoted(key)).isin(list(hot_keys))
    salted = frame.withColumn(
        salt, F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated = lookup.withColumn(
        salt,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return skew_join(salted, replicated, [key, salt], how).drop(salt)


def broadcast_or_salted_join(
    frame: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_column: str,
    hash_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join the materialised ``lookup`` if it fits Spark's broadcast threshold, else use ``salted_join``."""
    if _estimate_size_bytes(lookup) <= get_broadcast_threshold(frame.sparkSession):
        return skew_join(frame, F.broadcast(lookup), keys, how)
    return salted_join(frame, lookup, keys, count_column, hash_expr, how)


def _estimate_size_bytes(frame: DataFrame) -> int:
    """Estimate the total size of a DataFrame's rows in bytes."""
    variable_width = [
        field.name
        for field in frame.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    lengths = (
        f"coalesce(octet_length(string({quoted(name)})), 0)" for name in variable_width
    )
    return (
        frame.selectExpr(
            f"sum({' + '.join([f'{8 * len(frame.columns)}L', *lengths])})"
        ).first()[0]
        or 0
    )


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Materialise a DataFrame and add a broadcast hint if its estimated size is at most ``max_bytes``.

    Without the hint, Spark only detects that a derived table is small after it has started shuffling the other side.
    """
    materialised = materialise(lookup)
    return (
        F.broadcast(materialised)
        if _estimate_size_bytes(materialised) <= max_bytes
        else materialised
    )
