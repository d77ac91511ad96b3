"""Nightly job: incrementally ingest new postings and recompute the marts for recent days."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame

from ledgerspark.functions import fields
from ledgerspark.functions.literals import literal
from ledgerspark.jobs import marts
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import LookupTable
from ledgerspark.periods import ONE_DAY, Period
from ledgerspark.schema import BALANCES, POSTINGS, Field, Table
from ledgerspark.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOOKBACK_DAYS = 5

# All arrivals ingested so far. Each run writes one batch, numbered by the intake column.
INGESTED_ARRIVALS = Table(
    "live",
    "taken_arrivals",
    (
        Field("arrival_id", "bigint", required=True),
        *POSTINGS.fields,
        Field("night", "date", required=True),
        Field("too_late", "boolean", required=True),
        Field("intake", "int", required=True),
    ),
    partition="intake",
)


def run_nightly_load(
    warehouse: Warehouse,
    arrivals_df: DataFrame,
    run_date: date,
    look_back: int = LOOKBACK_DAYS,
) -> int:
    """Append new journal arrivals up to ``run_date`` and refresh recent days in both marts.

    The refresh period covers ``run_date``, the preceding ``look_back`` days and any earlier days
    not yet loaded, but never the opening balance day. Postings dated before that period are stored
    without affecting the marts. Their count is logged and returned, and :func:`get_late_postings`
    lists them. Reruns never append duplicate postings, even after an interrupted run.
    """
    period = _get_refresh_period(warehouse, run_date, look_back)
    batch_id = _append_last_batch(warehouse) + 1
    arrived_df = arrivals_df.filter(
        f"{fields.to_utc_date('arrived_at')} <= {literal(run_date)}"
    )
    new_df = _filter_new_arrivals(
        arrived_df, warehouse.read(INGESTED_ARRIVALS)
    ).selectExpr(
        "*",
        f"{literal(run_date)} AS night",
        f"oper_date < {literal(period.first)} AS too_late",
        f"{batch_id} AS intake",
    )
    warehouse.append_once(INGESTED_ARRIVALS, new_df, str(batch_id))
    _append_last_batch(warehouse)
    if (
        late_count := warehouse.read(INGESTED_ARRIVALS, [batch_id])
        .filter("too_late")
        .count()
    ):
        logger.warning(
            "night of %s: %d new postings predate %s",
            run_date,
            late_count,
            period.first,
        )
    marts.backfill(warehouse, period)
    return late_count


def get_late_postings(warehouse: Warehouse) -> DataFrame:
    """Return postings dated before the refresh period of the run that ingested them."""
    return (
        warehouse.read(INGESTED_ARRIVALS).filter("too_late").drop("too_late", "intake")
    )


def _filter_new_arrivals(arrivals_df: DataFrame, ingested_df: DataFrame) -> DataFrame:
    """Return the arrivals whose id is not in ``ingested_df``.

    Ids are compared as bitmaps of 64-bit words to avoid shuffling the journal's old postings.
    Arrivals with a null id are kept so that the table's constraints reject them on write.
    """
    if ingested_df.isEmpty():
        return arrivals_df
    word_expr = "shiftright(arrival_id, 6) AS _word"
    bit_expr = "shiftleft(1L, int(arrival_id & 63))"
    id_bits_df = arrivals_df.selectExpr(
        word_expr, f"{bit_expr} AS sent", "0L AS taken"
    ).union(ingested_df.selectExpr(word_expr, "0L", bit_expr))
    bitmap_df = aggregate_by(
        id_bits_df, ["_word"], "bit_or(sent) & ~bit_or(taken) AS _new"
    ).filter("_new != 0")
    return (
        LookupTable.stored(bitmap_df, ["_word"])
        .attach(arrivals_df.selectExpr("*", word_expr), "left", skewed=False)
        .filter(f"arrival_id IS NULL OR (_new & {bit_expr}) != 0")
        .select(*arrivals_df.columns)
    )


def _append_last_batch(warehouse: Warehouse) -> int:
    """Idempotently append the latest batch to the postings. Return its id, or 0 if none exists."""
    batch_id = int(warehouse.last_addition(INGESTED_ARRIVALS) or 0)
    if batch_id:
        warehouse.append_once(
            POSTINGS, warehouse.read(INGESTED_ARRIVALS, [batch_id]), str(batch_id)
        )
    return batch_id


def _get_refresh_period(warehouse: Warehouse, run_date: date, look_back: int) -> Period:
    lookback_start = run_date - look_back * ONE_DAY
    if run_status := marts.get_balance_run_status(warehouse):
        incomplete_days = (
            day for day, succeeded in run_status.items() if not succeeded
        )
        return Period(
            max(
                min(lookback_start, max(run_status) + ONE_DAY, *incomplete_days),
                min(run_status),
            ),
            run_date,
        )
    seeded_days = warehouse.stored_days(BALANCES)
    return Period(
        seeded_days[-1] + ONE_DAY if seeded_days else lookback_start, run_date
    )
