"""Schemas for the warehouse tables and their source extracts.

Tables are organized in three layers: ``ds`` holds detail data from the source system, ``dm`` the
derived data marts and ``logs`` the job run log. ``debet`` and ``reduced_cource`` are the source
system's own spellings.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

MONEY = "decimal(18,2)"
LEG_VALUE = "decimal(28,2)"
TOTAL = "decimal(38,2)"
RATE = "decimal(18,8)"
FIGURE = "decimal(23,8)"
FIGURE_TOTAL = "decimal(38,8)"

EXTRACT_SEPARATOR = ";"
REPORT_SEPARATOR = ","


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``max_length`` counts code points."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: int | None = None

    @property
    def scale(self) -> int:
        """The number of decimal places in a numeric column."""
        return (
            int(self.type.rstrip(")").split(",")[1])
            if self.type.startswith("decimal")
            else 0
        )


@dataclass(frozen=True)
class Table:
    """A table definition. Data is partitioned and overwritten by the ``partition`` column."""

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition: str | None = None

    @property
    def columns(self) -> list[str]:
        """Column names, in order."""
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def clone(self, name: str) -> Table:
        """Return a copy with a new name and the same columns and constraints."""
        return replace(self, name=name)

    def widened(self) -> Table:
        """Return a copy with decimal columns widened to precision 38 to hold running totals."""
        fields = (
            (
                replace(f, type=f"decimal(38,{f.scale})")
                if f.type.startswith("decimal")
                else f
            )
            for f in self.fields
        )
        return replace(self, fields=tuple(fields))

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


@dataclass(frozen=True)
class Extract:
    """The layout of the source CSV file for ``table``.

    ``dated_by`` names a day-first date column delimited by ``date_separator``; rows where it cannot
    be parsed are skipped rather than rejected. ``clipped`` columns are truncated to their maximum
    length. ``hand_kept`` columns are maintained in the warehouse and never appear in the extract.
    """

    table: Table
    dated_by: str | None = None
    date_separator: str = "-"
    clipped: tuple[str, ...] = ()
    hand_kept: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The name of the target table."""
        return self.table.name

    @property
    def file_name(self) -> str:
        """The extract's file name within a delivery."""
        return f"{self.name}.csv"

    @property
    def fields(self) -> list[Field]:
        """The fields in the extract, in order."""
        return [
            field for field in self.table.fields if field.name not in self.hand_kept
        ]

    @property
    def columns(self) -> list[str]:
        """Column names in the extract, in order."""
        return [field.name for field in self.fields]


def _text(name: str, max_length: int, required: bool = False) -> Field:
    return Field(name, "string", required, max_length)


def _make_amount_fields(data_type: str, *names: str) -> tuple[Field, ...]:
    return tuple(Field(name, data_type, required=True, default=0) for name in names)


SNAPSHOTS = Table(
    "ds",
    "ft_balance_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("currency_rk", "bigint"),
        Field("balance_out", MONEY),
    ),
    key=("on_date", "account_rk"),
    partition="on_date",
)

POSTINGS = Table(
    "ds",
    "ft_posting_f",
    (
        Field("oper_date", "date", required=True),
        Field("credit_account_rk", "bigint", required=True),
        Field("debet_account_rk", "bigint", required=True),
        Field("credit_amount", MONEY),
        Field("debet_amount", MONEY),
    ),
    partition="oper_date",
)

ACCOUNTS = Table(
    "ds",
    "md_account_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        _text("account_number", 20, required=True),
        _text("char_type", 1, required=True),
        Field("currency_rk", "bigint", required=True),
        _text("currency_code", 3, required=True),
    ),
    key=("data_actual_date", "account_rk"),
)

CURRENCIES = Table(
    "ds",
    "md_currency_d",
    (
        Field("currency_rk", "bigint", required=True),
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        _text("currency_code", 3),
        _text("code_iso_char", 3),
    ),
    key=("currency_rk", "data_actual_date"),
)

RATES = Table(
    "ds",
    "md_exchange_rate_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        Field("currency_rk", "bigint", required=True),
        Field("reduced_cource", RATE),
        _text("code_iso_num", 3),
    ),
    key=("data_actual_date", "currency_rk"),
)

_CHART_FLAGS = (
    Field("is_resident", "int"),
    Field("is_reserve", "int"),
    Field("is_reserved", "int"),
    Field("is_loan", "int"),
    Field("is_reserved_assets", "int"),
    Field("is_overdue", "int"),
    Field("is_interest", "int"),
    _text("pair_account", 5),
)

_CHART_TERMS = (
    Field("is_rub_only", "int"),
    _text("min_term", 1),
    _text("min_term_measure", 1),
    _text("max_term", 1),
    _text("max_term_measure", 1),
    _text("ledger_acc_full_name_translit", 1),
    _text("is_revaluation", 1),
    _text("is_correct", 1),
)

CHART = Table(
    "ds",
    "md_ledger_account_s",
    (
        _text("chapter", 1),
        _text("chapter_name", 16),
        Field("section_number", "int"),
        _text("section_name", 22),
        _text("subsection_name", 21),
        Field("ledger1_account", "int"),
        _text("ledger1_account_name", 47),
        Field("ledger_account", "bigint", required=True),
        _text("ledger_account_name", 153),
        _text("characteristic", 1),
        *_CHART_FLAGS,
        Field("start_date", "date", required=True),
        Field("end_date", "date"),
        *_CHART_TERMS,
    ),
    key=("ledger_account", "start_date"),
)

TURNOVER_AMOUNTS = (
    "credit_amount",
    "credit_amount_rub",
    "debet_amount",
    "debet_amount_rub",
)
BALANCE_AMOUNTS = ("balance_out", "balance_out_rub")

_ACCOUNT_DAY = (
    Field("on_date", "date", required=True),
    Field("account_rk", "bigint", required=True),
)

TURNOVER = Table(
    "dm",
    "dm_account_turnover_f",
    (*_ACCOUNT_DAY, *_make_amount_fields(MONEY, *TURNOVER_AMOUNTS)),
    key=("on_date", "account_rk"),
    partition="on_date",
)

BALANCES = Table(
    "dm",
    "dm_account_balance_f",
    (*_ACCOUNT_DAY, *_make_amount_fields(MONEY, *BALANCE_AMOUNTS)),
    key=("on_date", "account_rk"),
    partition="on_date",
)

# Form 101 reports four measures, each for rouble accounts, foreign currency accounts and the total.
MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
FIGURES = tuple(
    f"{measure}_{suffix}" for measure in MEASURES for suffix in ("rub", "val", "total")
)

REPORT = Table(
    "dm",
    "dm_f101_round_f",
    (
        Field("from_date", "date", required=True),
        Field("to_date", "date", required=True),
        _text("chapter", 1, required=True),
        _text("ledger_account", 5, required=True),
        _text("characteristic", 1, required=True),
        *_make_amount_fields(FIGURE, *FIGURES),
    ),
    key=("to_date", "ledger_account", "characteristic"),
    partition="to_date",
)

REPORT_COPY = REPORT.clone("dm_f101_round_f_v2")

RUNS = Table(
    "logs",
    "etl_runs",
    (
        Field("run_id", "bigint", required=True),
        Field("dag_id", "string", required=True),
        Field("task_id", "string", required=True),
        Field("started_at", "timestamp", required=True),
        Field("finished_at", "timestamp"),
        Field("status", "string"),
        Field("rows_loaded", "bigint"),
        Field("note", "string"),
    ),
    key=("run_id",),
)

DETAIL_TABLES = (SNAPSHOTS, POSTINGS, ACCOUNTS, CURRENCIES, RATES, CHART)
MART_TABLES = (TURNOVER, BALANCES, REPORT, REPORT_COPY)
TABLES = (*DETAIL_TABLES, *MART_TABLES, RUNS)

SNAPSHOT_EXTRACT = Extract(SNAPSHOTS, dated_by="on_date", date_separator=".")
POSTING_EXTRACT = Extract(POSTINGS, dated_by="oper_date", date_separator="-")
ACCOUNT_EXTRACT = Extract(ACCOUNTS)
CURRENCY_EXTRACT = Extract(CURRENCIES, clipped=("currency_code", "code_iso_char"))
RATE_EXTRACT = Extract(RATES)
CHART_EXTRACT = Extract(
    CHART, hand_kept=tuple(f.name for f in _CHART_FLAGS + _CHART_TERMS)
)

EXTRACTS = (
    SNAPSHOT_EXTRACT,
    POSTING_EXTRACT,
    ACCOUNT_EXTRACT,
    CURRENCY_EXTRACT,
    RATE_EXTRACT,
    CHART_EXTRACT,
)
