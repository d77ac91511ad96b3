"""Warehouse tables, stored as plain partitioned Parquet under one root directory."""

from __future__ import annotations

import json
import secrets
import threading
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerspark.errors import LedgerError
from ledgerspark.functions.literals import is_in, format_literals
from ledgerspark.operators.constraints import (
    breaches_as_errors,
    column_rules,
    conform_to_schema,
    enforce_constraints,
    fail_on_violation,
    overflow_rules,
)
from ledgerspark.operators.frames import create_empty_df
from ledgerspark.operators.upsert import get_latest_per_key, upsert
from ledgerspark.periods import from_unix_date
from ledgerspark.runtime import COMPRESSION
from ledgerspark.schema import RUNS, Table
from ledgerspark.sources.amendments import AMENDMENT, AmendmentLog
from ledgerspark.sources.drafts import Drafts
from ledgerspark.sources.files import FileSystem
from ledgerspark.sources.run_log import RunLog

_TABLE_METADATA_FILE = "_table.json"

Partitions = Sequence[date | int] | None


class Warehouse:
    """Versioned tables in ``<root>/<layer>/<name>/v<generation>``, plus the job run log.

    A full overwrite writes the table's next generation and then publishes it by adding a metadata
    file, so a failed or interrupted write leaves the table unchanged. This class never deletes
    earlier generations. Daily partitions are replaced in place by dynamic partition overwrite.
    Writes validate the table's constraints before changing anything, except for the ``adopt``
    methods. Streams write row-level updates (*amendments*), which :meth:`read` merges with the base
    files. Concurrent writers may write different tables, or overwrite different days of one table.

    ``origins`` maps tables to fallback Parquet paths that are used until the table's first write.
    These paths are never modified, which gives a copy-on-write clone of existing tables.
    """

    def __init__(
        self, spark: SparkSession, root: str, origins: Mapping[Table, str] | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, root)
        self.log = RunLog(spark, f"{self.root}/{RUNS.layer}/run_entries")
        self._origins = dict(origins or {})
        self._first_write = threading.Lock()

    def create(self, *tables: Table) -> None:
        """Create missing ``tables`` as empty tables, and validate the schema of existing ones."""
        for table in tables:
            stored_schema = self.stored_columns(table)
            if stored_schema is None and table not in self._origins:
                self._publish(table, self._next_path(table))
            elif stored_schema not in (
                None,
                {field.name: field.type for field in table.fields},
            ):
                raise LedgerError(f"{table} exists with other columns: {stored_schema}")

    def stored_columns(self, table: Table) -> dict[str, str] | None:
        """Return the column names and types of the latest published generation, if any."""
        generation = self.generation(table)
        if generation is None:
            return None
        metadata = self.files.read_text(
            f"{self._path(table, generation)}/{_TABLE_METADATA_FILE}"
        )
        return {
            field["name"]: field["type"] for field in json.loads(metadata)["fields"]
        }

    def generations(self, table: Table) -> Iterator[int]:
        """Yield the table's published generation numbers, latest first."""
        for generation in sorted(self._begun(table), reverse=True):
            if self.files.exists(
                f"{self._path(table, generation)}/{_TABLE_METADATA_FILE}"
            ):
                yield generation

    def generation(self, table: Table) -> int | None:
        """Return the table's current generation number, if any."""
        return next(self.generations(table), None)

    def location(self, table: Table) -> str | None:
        """Return the table's plain Parquet directory, current as of its last :meth:`settle`."""
        generation = self.generation(table)
        return (
            self._origins.get(table)
            if generation is None
            else self._path(table, generation)
        )

    def stored_days(self, table: Table) -> list[date]:
        """Return the sorted partition dates of a date-partitioned table."""
        location = self.location(table)
        names = self.files.names(location) if location else []
        prefix = f"{table.partition}="
        return [
            date.fromisoformat(n.removeprefix(prefix))
            for n in names
            if n.startswith(prefix)
        ]

    def read(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Read the table. If ``partitions`` is given, list and read only those partitions."""
        base_df, amendments_df = self.read_layers(table, partitions)
        if amendments_df is None:
            return base_df
        merged_df = upsert(base_df, amendments_df, table.key, AMENDMENT)
        return conform_to_schema(
            fail_on_violation(merged_df, overflow_rules(table), table.key), table
        )

    def read_layers(
        self, table: Table, partitions: Partitions = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the table's base rows and its pending amendments (``None`` if there are none)."""
        location = self.location(table)
        if location is None:
            return create_empty_df(self.spark, table), None
        partition_filter = (
            "true" if partitions is None else is_in(table.partition, partitions)
        )
        if location == self._origins.get(table):
            return self._scan(table, location).filter(partition_filter), None
        amendments = AmendmentLog.of(self.files, location)
        amendments_df = None
        if amendments.pending():
            reader = self.spark.read.schema(table.widened().ddl)
            amendments_df = reader.option("basePath", amendments.base_path).parquet(
                *amendments.pending()
            )
            amendments_df = amendments_df.filter(partition_filter)
        return self._scan(table, location, partitions), amendments_df

    def read_earlier(self, table: Table, generation: int | None = None) -> DataFrame:
        """Read an earlier generation, defaulting to the one before the current generation."""
        earlier = list(self.generations(table))[1:]
        matching = [number for number in earlier if generation in (None, number)]
        if not matching:
            raise LedgerError(f"the earlier generations of {table} are {earlier}")
        return self._scan(table, self._path(table, matching[0]))

    def runs(self) -> DataFrame:
        """Return one row per job run, combining migrated history with the run log."""
        return self.read(RUNS).unionByName(self.log.read())

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``, which may derive from it. Return the row count."""
        return self.adopt(table, enforce_constraints(rows, table))

    def adopt(self, table: Table, rows: DataFrame) -> int:
        """Like :meth:`replace`, but skip constraint checks to load validated or as-is rows."""
        path = self._next_path(table)
        row_count = self._write(
            table, conform_to_schema(rows, table), path, "errorifexists", "count(*)"
        )
        self._publish(table, path)
        return row_count

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append rows and return the row count. Their keys must not already be in the table."""
        return self._write(
            table,
            enforce_constraints(rows, table),
            self._owned(table),
            "append",
            "count(*)",
        )

    def adopt_partitions(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the partitions present in already validated ``rows``. Return the row count."""
        return self._write(
            table,
            conform_to_schema(rows, table),
            self._owned(table),
            "overwrite",
            "count(*)",
        )

    def append_once(self, table: Table, rows: DataFrame, label: str) -> None:
        """Append to a partitioned table idempotently: a repeat of the last ``label`` is a no-op."""
        if self.last_addition(table) != label:
            staging = Drafts(self.files, self.location(table), table.partition)
            staging_path = staging.new_path()
            self._write(
                table,
                enforce_constraints(rows, table),
                staging_path,
                "errorifexists",
                "count(*)",
            )
            staging.commit(staging_path, replacing=False, label=label)

    def last_addition(self, table: Table) -> str | None:
        """Complete the last :meth:`append_once` and return its label, searching all generations."""
        self._owned(table)
        paths = (
            self._path(table, generation) for generation in self.generations(table)
        )
        labels = (
            Drafts(self.files, path, table.partition).last_label() for path in paths
        )
        return next(filter(None, labels), None)

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        order_by: str,
        days: Sequence[date] | None = None,
    ) -> None:
        """Upsert already validated ``rows``, taking the row with the highest ``order_by`` per key.

        For an existing date-partitioned table, only the affected ``days`` are read and rewritten.
        """
        if self.generation(table) is not None:
            self.settle(table)
        self._merge(table, rows, order_by, days)

    def _merge(
        self,
        table: Table,
        rows: DataFrame,
        order_by: str,
        days: Sequence[date] | None = None,
    ) -> None:
        if table.partition is None or self.generation(table) is None:
            self.adopt(
                table, upsert(self.read_layers(table)[0], rows, table.key, order_by)
            )
            return
        staging = Drafts(self.files, self._owned(table), table.partition)
        days = days or [
            day for (day,) in rows.select(table.partition).distinct().collect()
        ]
        merged_df = upsert(
            self._scan(table, staging.folder, days), rows, table.key, order_by
        )
        staging_path = staging.new_path()
        self._write(
            table,
            conform_to_schema(merged_df, table),
            staging_path,
            "errorifexists",
            "count(*)",
            len(days),
        )
        staging.commit(staging_path, replacing=True)

    def amend(self, table: Table, rows: DataFrame, label: str) -> DataFrame:
        """Write ``rows`` as a merge-on-read upsert and return them as stored.

        If the latest amendment has the same ``label``, return it without recomputing. Extra
        columns are preserved for the caller. A decimal may exceed its column's precision, as a
        running total can temporarily, but the table is then unreadable until that value is amended.
        """
        amendments = AmendmentLog.of(self.files, self._owned(table))
        extra_columns = (
            column for column in rows.columns if column not in table.columns
        )
        rows = conform_to_schema(rows, table.widened(), *extra_columns)
        path = amendments.path(amendments.latest + (label != amendments.label))
        if label != amendments.label:
            validated_df = fail_on_violation(rows, column_rules(table), table.key)
            with breaches_as_errors():
                validated_df.write.parquet(
                    path, mode="overwrite", compression=COMPRESSION
                )
            amendments.add(label)
        return self.spark.read.schema(rows.schema).parquet(path)

    def settle(self, table: Table, at_least: int = 1) -> None:
        """Compact pending amendments into the base files if there are ``at_least`` that many.

        Raises ``ConstraintError`` and leaves the table unchanged if a decimal overflows its column.
        """
        amendments = AmendmentLog.of(self.files, self._owned(table))
        if len(amendments.pending()) >= at_least:
            latest_df = get_latest_per_key(
                self.read_layers(table)[1], table.key, AMENDMENT
            )
            with breaches_as_errors():
                self._merge(
                    table,
                    fail_on_violation(latest_df, overflow_rules(table), table.key),
                    AMENDMENT,
                )
            amendments.mark_settled()

    def replace_days(
        self,
        table: Table,
        rows: DataFrame,
        days: Sequence[date],
        grouped_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> dict[date, int]:
        """Overwrite exactly the partitions for ``days`` and return the row count per day.

        Days with no input rows are emptied. For ``grouped_by``, see
        :func:`ledgerspark.operators.constraints.enforce_constraints`. Evenly distributed rows do
        not need ``rebalance``; without it, each task writes one file per day.
        """
        if not days:
            return {}
        self.settle(table)
        path = self.location(table)
        partition_col = table.partition
        partition_rule = {
            f"day not being replaced in {table}": f"{partition_col} NOT IN ({format_literals(days)})"
        }
        rows = fail_on_violation(
            enforce_constraints(rows, table, grouped_by),
            partition_rule,
            [partition_col],
        )
        # approx_top_k is exact here because it tracks more items than there are days. Use epoch
        # days, since dates in observed metrics are converted via a calendar that omits some dates.
        day_counts_expr = f"approx_top_k(unix_date({partition_col}), {len(days)}, {2 * len(days) + 8})"
        metric_expr = f"struct(count(*), {day_counts_expr})"
        total, counts = self._write(
            table, rows, path, "overwrite", metric_expr, len(days), rebalance
        )
        observed_counts = {
            from_unix_date(epoch_day): count for epoch_day, count in counts
        }
        row_counts = {day: observed_counts.get(day, 0) for day in days}
        if sum(row_counts.values()) != total:
            raise LedgerError(
                f"{total} rows were written to {table}, but by day only {observed_counts}"
            )
        for day, count in row_counts.items():
            partition_path = f"{path}/{partition_col}={day}"
            if count == 0 and self.files.exists(partition_path):
                create_empty_df(self.spark, table).drop(partition_col).write.mode(
                    "overwrite"
                ).parquet(partition_path)
        return row_counts

    def _scan(
        self, table: Table, location: str, partitions: Partitions = None
    ) -> DataFrame:
        reader = self.spark.read.schema(table.ddl)
        paths = [location]
        if partitions is not None:
            partition_paths = (
                f"{location}/{table.partition}={value}"
                for value in sorted(set(partitions))
            )
            paths = [path for path in partition_paths if self.files.exists(path)]
            reader = reader.option("basePath", location)
        if not paths:
            return create_empty_df(self.spark, table)
        return reader.parquet(*paths).selectExpr(*table.columns)

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        path: str,
        mode: str,
        metric_expr: str,
        n_days: int = 0,
        rebalance: bool = True,
    ):
        """Write well-sized files and return the aggregate ``metric_expr`` over the rows written.

        Single-day writes are rebalanced evenly rather than by the partition column.
        """
        partition_cols = [table.partition] if table.partition else []
        observation = Observation()
        if rebalance:
            rows = rows.hint("rebalance", *([] if n_days == 1 else partition_cols))
        rows = rows.observe(observation, F.expr(f"{metric_expr} AS measure"))
        options = {
            "compression": COMPRESSION,
            "partitionOverwriteMode": "dynamic",
            # With the default attempt ID, this write would also commit files left by a killed job.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        with breaches_as_errors():
            rows.write.mode(mode).options(**options).partitionBy(
                *partition_cols
            ).parquet(path)
        return observation.get["measure"]

    def _owned(self, table: Table) -> str:
        """Return the table's warehouse directory, creating it and finishing any pending commit."""
        with self._first_write:
            if table in self._origins and self.generation(table) is None:
                self.adopt(table, self.read(table))
            self.create(table)
            location = self.location(table)
            Drafts(self.files, location, table.partition).finish()
        return location

    def _publish(self, table: Table, path: str) -> None:
        self.files.write_text(
            f"{path}/{_TABLE_METADATA_FILE}", json.dumps(asdict(table), indent=1)
        )

    def _begun(self, table: Table) -> list[int]:
        """Return all generation numbers in storage, including unpublished ones."""
        names = self.files.names(f"{self.root}/{table.layer}/{table.name}")
        return [
            int(name[1:]) for name in names if name[0] == "v" and name[1:].isdigit()
        ]

    def _path(self, table: Table, generation: int) -> str:
        return f"{self.root}/{table.layer}/{table.name}/v{generation}"

    def _next_path(self, table: Table) -> str:
        return self._path(table, max(self._begun(table), default=0) + 1)
