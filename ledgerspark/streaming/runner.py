"""Apply each micro-batch to stored tables exactly once, at a cost proportional to the batch size.

Input can arrive arbitrarily late, so no watermark could safely evict streaming state. State is
kept in the stored tables instead. Each batch looks up its own keys and writes the updated rows
once, as an amendment labelled with the batch ID. A batch replayed after a restart finds that
label and is not applied twice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.errors import ConstraintError
from ledgerspark.operators.joins import LookupTable
from ledgerspark.operators.upsert import get_latest_per_key
from ledgerspark.schema import Field, Table
from ledgerspark.sources.amendments import AMENDMENT
from ledgerspark.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}

COMPACTION_BATCHES_SETTING = "spark.ledgerspark.settleBatches"
DEFAULT_COMPACTION_BATCHES = 100


def define_rejects_table(name: str, *fields: Field) -> Table:
    """Define a table for a stream's rejected rows, partitioned by batch ID."""
    batch_id = Field("batch_id", "bigint", required=True)
    return Table("refused", name, (*fields, batch_id), partition=batch_id.name)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of a ``stream``."""

    stream: str
    id: int
    rows: DataFrame
    warehouse: Warehouse

    def stored_like(self, table: Table, changes: DataFrame) -> DataFrame:
        """Return the table's current rows for the keys in ``changes``, at stored decimal precision.

        Only partitions containing those keys are read, and their other rows are not shuffled.
        """
        keys, base, amendments = self._layers(table, changes)
        if amendments is None:
            return keys.attach(base, "semi", skewed=False)
        matched = keys.attach(
            union_all_versions(base, amendments), "semi", skewed=False
        )
        return get_latest_per_key(matched, table.key, AMENDMENT).drop(AMENDMENT)

    def versions_near(self, table: Table, changes: DataFrame) -> DataFrame:
        """Return all stored row versions for the keys in ``changes``, with ``amendment`` numbers.

        Intended for callers that group by key anyway, so this does not shuffle. If there are too
        many keys to broadcast, the result also includes the other keys in the same partitions.
        """
        keys, base, amendments = self._layers(table, changes)
        versions = union_all_versions(base, amendments)
        return keys.attach(versions, "semi") if keys.is_small else versions

    def _layers(
        self, table: Table, changes: DataFrame
    ) -> tuple[LookupTable, DataFrame, DataFrame | None]:
        partition_columns = [table.partition] if table.partition else []
        counts = changes.groupBy(*partition_columns).count().collect()
        keys = LookupTable(
            changes.select(*table.key), table.key, sum(row["count"] for row in counts)
        )
        base, amendments = self.warehouse.read_layers(
            table, [row[0] for row in counts] if partition_columns else None
        )
        return keys, base, amendments

    def amend(self, table: Table, df: DataFrame) -> DataFrame:
        """Idempotently write this batch's amendment to ``table`` and return the stored rows."""
        return self.warehouse.amend(table, df, f"{self.stream} batch {self.id}")

    def refuse(self, table: Table, df: DataFrame) -> None:
        """Write ``df`` to a :func:`define_rejects_table` table, overwriting any earlier attempt."""
        self.warehouse.adopt_partitions(
            table, df.selectExpr("*", f"{self.id} AS batch_id")
        )


def union_all_versions(base: DataFrame, amendments: DataFrame | None) -> DataFrame:
    """Union a table's base and amendment layers, treating base rows as amendment 0."""
    versions = base.selectExpr("*", f"0 AS {AMENDMENT}")
    return versions if amendments is None else versions.unionByName(amendments)


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    tables: Sequence[Table],
    merge_batch: Callable[[MicroBatch], None],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start the stream ``name``, or resume it from its checkpoint.

    ``merge_batch`` amends each of ``tables``. A table's amendments are compacted into its base
    files whenever their count reaches ``spark.ledgerspark.settleBatches``.
    """
    compaction_threshold = int(
        warehouse.spark.conf.get(
            COMPACTION_BATCHES_SETTING, str(DEFAULT_COMPACTION_BATCHES)
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(MicroBatch(name, batch_id, batch_df, warehouse))
        for table in tables:
            try:
                warehouse.settle(table, at_least=compaction_threshold)
            except ConstraintError as exc:
                logger.warning(
                    "%s cannot be read until later input offsets: %s", table, exc
                )

    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}/checkpoint")
        .trigger(**trigger)
        .start()
    )
