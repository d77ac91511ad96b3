"""Order-dependent window operators that avoid sorting an unbounded group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.literals import format_literals
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import find_skewed_keys
from ledgerspark.runtime import materialize
from ledgerspark.schema import TOTAL

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_run_start(
    spans: DataFrame,
    partition_by: str,
    same: Sequence[str] = (),
    name: str = "run_start",
) -> DataFrame:
    """Add the start date of the contiguous run that each span belongs to (gaps and islands).

    Spans cover ``valid_from`` to ``valid_to`` inclusive and must not overlap within a key, so each
    key has at most one span per calendar day. A date gap or a change in any of the ``same`` columns
    starts a new run.
    """
    window = f"OVER (PARTITION BY {partition_by} ORDER BY valid_from)"
    continues_run = " AND ".join(
        [
            f"lag(valid_to) {window} <=> date_sub(valid_from, 1)",
            *(f"lag({column}) {window} <=> {column}" for column in same),
        ]
    )
    with_boundaries = spans.selectExpr(
        "*", f"if({continues_run}, NULL, valid_from) AS _break"
    )
    return with_boundaries.selectExpr(*spans.columns, f"max(_break) {window} AS {name}")


def merge_adjacent_spans(
    spans: DataFrame, key_cols: Sequence[str], same: Sequence[str]
) -> DataFrame:
    """Merge each :func:`with_run_start` run into one span, keeping ``key_cols`` and ``same``.

    Filters to the last span of each run instead of aggregating, so no task builds a hash table.
    """
    partition_by = ", ".join(key_cols)
    window = f"OVER (PARTITION BY {partition_by} ORDER BY valid_from)"
    return (
        with_run_start(spans, partition_by, same)
        .selectExpr("*", f"lead(run_start) {window} <=> run_start AS _continues")
        .filter("NOT _continues")
        .selectExpr(*key_cols, "run_start AS valid_from", "valid_to", *same)
    )


def with_predecessor(
    df: DataFrame,
    group: Sequence[str],
    sequence_col: str,
    name: str,
    block_bits: int = 16,
) -> DataFrame:
    """Add the previous value (lag) of the unique integer ``sequence_col`` within each group.

    Each group is split into blocks of ``2**block_bits`` values. Rows are sorted only within their
    block, and the first row of a block takes the last value of the previous block.
    """
    block_keys = [*group, "_block"]
    partition_by = ", ".join(group)
    with_blocks = df.selectExpr(
        "*", f"shiftright({sequence_col}, {block_bits}) AS _block"
    )
    block_lags = aggregate_by(
        with_blocks, block_keys, f"max({sequence_col}) AS _last"
    ).selectExpr(
        *block_keys,
        f"lag(_last) OVER (PARTITION BY {partition_by} ORDER BY _block) AS _link",
    )
    lag_in_block = f"lag({sequence_col}) OVER (PARTITION BY {partition_by}, _block ORDER BY {sequence_col})"
    joined = with_blocks.join(block_lags, block_keys)
    return joined.selectExpr(*df.columns, f"coalesce({lag_in_block}, _link) AS {name}")


def with_running_totals(
    df: DataFrame, group: str, order: Sequence[str], amount: str
) -> DataFrame:
    """Add ``row_no`` and the ``running_total`` of the ``amount`` expression within each group.

    ``group`` must be a non-null column. Rows are sorted ascending by ``order``, with nulls last and
    ties broken arbitrarily. Non-skewed groups use a plain window. Skewed groups are range
    partitioned into evenly sized slices that are summed independently; a group that spans several
    slices is then offset by its totals from the preceding slices.
    """
    splits_by_key = dict(find_skewed_keys(df, [group]).collect())
    if not splits_by_key:
        return _with_partition_running_totals(df, [group], order, amount)
    skewed_keys = format_literals(splits_by_key)
    slice_count = sum(splits_by_key.values())
    non_skewed = _with_partition_running_totals(
        df.filter(f"{group} NOT IN ({skewed_keys})"), [group], order, amount
    )
    sliced = _assign_range_slices(
        df.filter(f"{group} IN ({skewed_keys})"), [group, *order], slice_count
    )
    repartitioned = sliced.repartitionById(slice_count, "_slice")
    return non_skewed.union(
        _with_partition_running_totals(repartitioned, [group, "_slice"], order, amount)
        .join(
            F.broadcast(_compute_slice_offsets(sliced, group, amount)),
            ["_slice", group],
            "left",
        )
        .selectExpr(
            *df.columns,
            "row_no + coalesce(_rows_before, 0)",
            f"CAST(running_total + coalesce(_total_before, 0) AS {TOTAL})",
        )
    )


def _with_partition_running_totals(
    df: DataFrame, partition_cols: Sequence[str], order: Sequence[str], amount: str
) -> DataFrame:
    order_by = ", ".join(f"{column} NULLS LAST" for column in order)
    window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    return df.selectExpr(
        "*",
        f"count(*) OVER ({window}) AS row_no",
        f"CAST(sum({amount}) OVER ({window}) AS {TOTAL}) AS running_total",
    )


def _assign_range_slices(
    df: DataFrame, order: Sequence[str], slice_count: int
) -> DataFrame:
    """Range partition ``df`` by ``order`` and add the partition ID as ``_slice``.

    Ties are broken by input partition, so a slice need not hold more than one input partition's
    worth of tied rows. Range boundaries are sampled, so the result is materialized to ensure that
    every reader sees the same boundaries.
    """
    partitioned = df.selectExpr(
        "*", "spark_partition_id() AS _origin"
    ).repartitionByRange(slice_count, *map(F.asc_nulls_last, order), "_origin")
    sliced = partitioned.selectExpr(*df.columns, "spark_partition_id() AS _slice")
    return materialize(sliced, "slices")


def _compute_slice_offsets(sliced: DataFrame, group: str, amount: str) -> DataFrame:
    """Compute the row count and total in preceding slices for each slice's first and last group.

    Returns at most two rows per slice.
    """
    subtotals = aggregate_by(
        sliced, ["_slice", group], "count(*) AS _rows", f"sum({amount}) AS _sum"
    )
    subtotal = f"struct({group}, _rows, _sum)"
    preceding_window = (
        f"OVER (PARTITION BY {group} ORDER BY _slice {PRECEDING_ROWS_FRAME})"
    )
    return (
        aggregate_by(
            subtotals,
            ["_slice"],
            f"array_distinct(array(min({subtotal}), max({subtotal}))) AS _ends",
        )
        .selectExpr("_slice", "inline(_ends)")
        .selectExpr(
            "_slice",
            group,
            f"sum(_rows) {preceding_window} AS _rows_before",
            f"sum(_sum) {preceding_window} AS _total_before",
        )
    )
