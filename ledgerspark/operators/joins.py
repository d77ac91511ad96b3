"""Skew-aware joins between large fact tables and lookup tables of any size."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.runtime import (
    materialize,
    materialize_measured,
    get_shuffle_partitions,
)

BROADCAST_ROWS_SETTING = "spark.ledgerspark.broadcastRows"
DEFAULT_BROADCAST_ROWS = 2_000_000

SKEW_ROWS_SETTING = "spark.ledgerspark.busyRows"
DEFAULT_SKEW_ROWS = 20_000

_SAMPLE_FRACTION = 0.01
# Fraction of the remaining broadcast row budget that a single iteration may use.
_STEP_SHARE = 0.02


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


@dataclass(frozen=True)
class LookupTable:
    """A narrow table with few rows per key, to be joined to a fact table on ``keys``.

    ``max_rows`` is a guaranteed upper bound on the row count. If it is within
    ``spark.ledgerspark.broadcastRows``, the table is broadcast. Otherwise a shuffle join is used,
    with skewed keys salted across multiple tasks.
    """

    rows: DataFrame
    keys: Sequence[str]
    max_rows: int

    @classmethod
    def stored(cls, df: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Materialize ``df`` in scratch space and use its exact row count as the bound."""
        materialized_df, row_count = materialize_measured(df, "lookup", "count(*)")
        return cls(materialized_df, keys, row_count)

    @classmethod
    def bounded(cls, df: DataFrame, keys: Sequence[str], max_rows: int) -> LookupTable:
        """Use a possibly loose bound if it allows a broadcast; otherwise materialize ``df``."""
        lookup = cls(df, keys, max_rows)
        return lookup if lookup.is_small else cls.stored(df, keys)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.max_rows <= get_broadcast_limit(self.rows.sparkSession)

    def attach(
        self,
        facts: DataFrame,
        how: str = "inner",
        where: str = "true",
        keys_like: DataFrame | None = None,
        skewed: bool = True,
    ) -> DataFrame:
        """Join ``facts`` to this table on the join keys and the ``where`` condition.

        ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Skewed keys are detected by sampling
        ``facts`` or, if given, ``keys_like``: a cheaper DataFrame with a similar key distribution.
        Pass ``skewed=False`` to skip skew detection when ``facts`` has few rows per key.
        """
        if self.is_small:
            return _join(facts, F.broadcast(self.rows), self.keys, how, where)
        if not skewed:
            return _join(facts, self.rows.hint("merge"), self.keys, how, where)
        salter = _KeySalter(facts if keys_like is None else keys_like, self.keys)
        return salter.join(salter.spread(facts), self.rows, how, where)


class IterativeJoin:
    """Joins a materialized fact table to a different table, of any size, on each iteration.

    Broadcasts pass through the driver, so all iterations share the broadcast row budget of a single
    :class:`LookupTable`, and each may use only a small fraction of it.

    If a shuffle is needed, the fact table is salted, partitioned and cached once, so later joins
    shuffle only the other side. Use this as a context manager to unpersist the cache on exit.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str]) -> None:
        self._facts = facts
        self._keys = list(keys)
        self._rows_to_broadcast = get_broadcast_limit(facts.sparkSession)
        self._salting: _KeySalter | None = None
        self._spread: DataFrame | None = None

    def __enter__(self) -> IterativeJoin:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._spread is not None:
            self._spread.unpersist()

    def join(self, lookup_df: DataFrame, row_count: int) -> DataFrame:
        """Inner join to ``lookup_df``, which must have ``row_count`` rows and unique keys."""
        spark = lookup_df.sparkSession
        if row_count <= self._rows_to_broadcast * _STEP_SHARE:
            self._rows_to_broadcast -= row_count
            return _join(self._facts, F.broadcast(lookup_df), self._keys)
        if self._salting is None:
            self._salting = _KeySalter(self._facts, self._keys)
            keys = self._salting.keys
            salted_facts = self._salting.spread(self._facts).repartition(
                get_shuffle_partitions(spark), *keys
            )
            self._spread = salted_facts.sortWithinPartitions(*keys).persist()
            self._spread.count()
        return self._salting.join(self._spread, lookup_df)


def find_skewed_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys that would fill over half a shuffle partition, with their salt count (``_ways``).

    There are fewer than two such keys per shuffle partition, so the result is safe to broadcast or
    collect. The minimum salt bucket size is about ``spark.ledgerspark.busyRows`` rows. Counts are
    estimated from a sample; estimation errors affect only load balance, not correctness.
    """
    spark = facts.sparkSession
    min_rows = int(spark.conf.get(SKEW_ROWS_SETTING, str(DEFAULT_SKEW_ROWS)))
    counts = facts.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    bucket_size = f"greatest(sampled / {2 * get_shuffle_partitions(spark)}, {min_rows * _SAMPLE_FRACTION})"
    return (
        counts.withColumn("sampled", counts.selectExpr("sum(count)").scalar())
        .selectExpr(*keys, f"CAST(ceil(count / {bucket_size}) AS int) AS _ways")
        .filter("_ways > 1")
    )


class _KeySalter:
    """Salts the join keys returned by :func:`find_skewed_keys`.

    The skewed keys are materialized so that both sides of the join see the same set.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str]) -> None:
        self._busy = materialize(find_skewed_keys(facts, keys), "busy-keys")
        self._plain_keys = list(keys)
        self.keys = [*keys, "_salt"]

    def spread(self, facts: DataFrame) -> DataFrame:
        """Assign each fact row to one of its key's salt buckets.

        The salt depends on the row's values and input partition, not on row order. This keeps task
        retries deterministic while still distributing identical rows across buckets.
        """
        hashable_cols = (
            name for name, dtype in facts.dtypes if not re.search("map<|variant", dtype)
        )
        row_hash = f"xxhash64(spark_partition_id(), {', '.join(hashable_cols)})"
        return self._salted(
            facts, f"if(_ways IS NULL, 0, CAST(pmod({row_hash}, _ways) AS int))"
        )

    def join(
        self,
        salted_facts: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        where: str = "true",
    ) -> DataFrame:
        """Join ``salted_facts`` to ``lookup_df``, replicating lookup rows for each salt value."""
        replicated = self._salted(
            lookup_df, "explode(sequence(0, coalesce(_ways, 1) - 1))"
        )
        return _join(
            salted_facts, replicated.hint("merge"), self.keys, how, where
        ).drop("_salt")

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.join(F.broadcast(self._busy), self._plain_keys, "left")
        return with_salt_counts.selectExpr(*df.columns, f"{salt_expr} AS _salt")


def _join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(
        [*(f"{a} = {b}" for a, b in key_aliases.items()), f"({where})"]
    )
    joined = facts.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    )
    return joined.drop(*key_aliases.values())
