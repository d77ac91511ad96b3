"""Deduplicate and upsert batches of rows into keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerspark.operators.frames import aggregate_by


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Return the row with the greatest value of the ``order_by`` expression for each key.

    Partial aggregation keeps one row per key in each task before the shuffle, so skew is harmless.
    """
    value_cols = ", ".join(column for column in df.columns if column not in key_cols)
    latest = aggregate_by(
        df, key_cols, f"max_by(struct({value_cols}), {order_by}) AS latest"
    )
    return latest.selectExpr(
        *(name if name in key_cols else f"latest.{name}" for name in df.columns)
    )


def upsert(
    target: DataFrame, batch: DataFrame, key_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Return ``target`` with the latest row for each key in ``batch`` inserted or updated.

    Nulls in the batch overwrite existing values. Columns missing from the batch keep their existing
    values in updated rows and are null in inserted rows.
    """
    key_cols = list(key_cols)
    latest = get_latest_per_key(batch, key_cols, order_by)
    unchanged = target.join(latest, key_cols, "anti")
    batch_cols = set(batch.columns)
    missing_cols = [column for column in target.columns if column not in batch_cols]
    if missing_cols:
        latest = latest.join(target.select(*key_cols, *missing_cols), key_cols, "left")
    return latest.selectExpr(*target.columns).unionByName(unchanged)


def filter_new_rows(
    target: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key does not exist in ``target``."""
    return batch.join(target, list(key_cols), "anti")
