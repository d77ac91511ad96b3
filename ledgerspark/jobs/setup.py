"""Jobs to create a warehouse and migrate existing data into it."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row

from ledgerspark.operators.constraints import count_violations
from ledgerspark.runtime import run_in_parallel
from ledgerspark.schema import RUNS, TABLES, Table
from ledgerspark.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def create_tables(warehouse: Warehouse) -> None:
    """Create the detail, mart and log tables if they do not exist."""
    warehouse.create(*TABLES)


def migrate_tables(
    warehouse: Warehouse, source_dfs: Mapping[Table, DataFrame]
) -> list[Row]:
    """Load existing rows into the tables unchanged. Log and return any constraint violations."""

    def collect_violations(table: Table) -> list[Row]:
        return (
            count_violations(source_dfs[table], table)
            .filter("breach_count > 0")
            .collect()
        )

    results = run_in_parallel(
        warehouse.spark,
        *(partial(warehouse.adopt, table, df) for table, df in source_dfs.items()),
        *(partial(collect_violations, table) for table in source_dfs),
    )
    violations = [
        violation
        for table_violations in results[len(source_dfs) :]
        for violation in table_violations
    ]
    for violation in violations:
        logger.warning("%s: %s in %d rows", *violation)
    return violations


def register_views(warehouse: Warehouse) -> None:
    """Register each table's current snapshot as a temp view under its unqualified name."""
    for table in TABLES:
        df = warehouse.runs() if table == RUNS else warehouse.read(table)
        df.createOrReplaceTempView(table.name)
