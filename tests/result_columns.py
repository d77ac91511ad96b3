"""Expected output schema (column names and types) that consumers of each built-in query rely on."""

_RESULT_SCHEMA_SPECS = """
load_extracts:
    attempt int, table_name string, status string, rows_loaded bigint, rows_stored bigint

load_postings:
    oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount decimal(18,2),
    debet_amount decimal(18,2)

load_balances:
    on_date date, account_rk bigint, currency_rk bigint, balance_out decimal(18,2)

upsert_snapshot_days:
    on_date date, rows_loaded bigint, inserted bigint, updated bigint, unchanged bigint,
    untouched bigint, balance_total decimal(38,2)

load_accounts compact_account_versions stream_account_upserts:
    data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string,
    char_type string, currency_rk bigint, currency_code string

load_currencies:
    currency_rk bigint, data_actual_date date, data_actual_end_date date, currency_code string,
    code_iso_char string

load_rates:
    data_actual_date date, data_actual_end_date date, currency_rk bigint,
    reduced_cource decimal(18,8), code_iso_num string

load_ledger:
    chapter string, chapter_name string, section_number int, section_name string,
    subsection_name string, ledger1_account int, ledger1_account_name string, ledger_account bigint,
    ledger_account_name string, characteristic string, is_resident int, is_reserve int,
    is_reserved int, is_loan int, is_reserved_assets int, is_overdue int, is_interest int,
    pair_account string, start_date date, end_date date, is_rub_only int, min_term string,
    min_term_measure string, max_term string, max_term_measure string,
    ledger_acc_full_name_translit string, is_revaluation string, is_correct string

clean_extracts:
    table_name string, line_no bigint, fate string

create_warehouse:
    schema_name string, table_name string, column_count int, row_count bigint

check_stored_constraints:
    table_name string, rule string, breach_count bigint

check_extract_columns:
    table_name string, line_no bigint, column_name string, problem string, raw_value string

repeated_extract_keys:
    table_name string, key_id bigint, key_date date, row_count bigint, first_line_no bigint,
    last_line_no bigint

duplicate_postings:
    first_line_no bigint, last_line_no bigint, copies bigint, oper_date date,
    lost_debet_amount decimal(38,2)

clean_postings_keep_one stream_clean_postings:
    line_no bigint, oper_date date, credit_account_rk bigint, debet_account_rk bigint,
    credit_amount decimal(18,2), debet_amount decimal(18,2)

account_upsert_changes:
    data_actual_date date, account_rk bigint, line_no bigint, action string, changed_columns string

posting_reload_diff:
    oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount decimal(18,2),
    debet_amount decimal(18,2), stored_copies bigint, delivered_copies bigint

account_turnover replace_turnover_days stream_turnover:
    on_date date, account_rk bigint, credit_amount decimal(18,2), credit_amount_rub decimal(18,2),
    debet_amount decimal(18,2), debet_amount_rub decimal(18,2)

opening_balance account_balance:
    on_date date, account_rk bigint, balance_out decimal(18,2), balance_out_rub decimal(18,2)

backfill_marts nightly_marts:
    on_date date, account_rk bigint, credit_amount decimal(18,2), credit_amount_rub decimal(18,2),
    debet_amount decimal(18,2), debet_amount_rub decimal(18,2), balance_out decimal(18,2),
    balance_out_rub decimal(18,2)

late_posting_profile:
    days_late bigint, posting_count bigint, debet_rub decimal(38,2), covered_share double,
    missed_postings bigint, missed_account_days bigint

restate_marts:
    on_date date, account_rk bigint, old_balance_out decimal(18,2),
    old_balance_out_rub decimal(18,2), balance_out decimal(18,2), balance_out_rub decimal(18,2)

reseed_opening_balance:
    on_date date, account_rk bigint, balance_out decimal(18,2), balance_out_rub decimal(18,2),
    added boolean

daily_rates:
    currency_rk bigint, on_date date, rate_start date, rate decimal(18,8), defaulted boolean

valued_posting_legs:
    oper_date date, account_rk bigint, side string, other_account_rk bigint, ledger_account string,
    currency_rk bigint, amount decimal(18,2), rate decimal(18,8), amount_rub decimal(28,2)

accounts_in_force:
    account_rk bigint, data_actual_date date, account_number string, char_type string,
    is_rub boolean, ledger_account string, ledger_account_name string, code_iso_char string

f101_report f101_quarter month_end_close f101_month_to_date import_f101 stream_f101:
    from_date date, to_date date, chapter string, ledger_account string, characteristic string,
    balance_in_rub decimal(23,8), balance_in_val decimal(23,8), balance_in_total decimal(23,8),
    turn_deb_rub decimal(23,8), turn_deb_val decimal(23,8), turn_deb_total decimal(23,8),
    turn_cre_rub decimal(23,8), turn_cre_val decimal(23,8), turn_cre_total decimal(23,8),
    balance_out_rub decimal(23,8), balance_out_val decimal(23,8), balance_out_total decimal(23,8)

export_f101:
    line_no bigint, line string

f101_account_lines:
    account_rk bigint, ledger_account string, characteristic string, is_rub boolean, chapter string,
    balance_in decimal(38,2), turn_deb decimal(38,2), turn_cre decimal(38,2),
    balance_out decimal(38,2), times_counted bigint

f101_rollup:
    level string, node string, characteristic string, report_rows bigint, balance_in decimal(38,8),
    turn_deb decimal(38,8), turn_cre decimal(38,8), balance_out decimal(38,8)

f101_rollforward_breaks:
    account_rk bigint, ledger_account string, characteristic string, is_rub boolean,
    expected_out decimal(38,2), balance_out decimal(38,2), difference decimal(38,2),
    days_in_force bigint

detect_file_encodings:
    file_id bigint, encoding string, has_bom boolean, char_count bigint, cyrillic_count bigint

read_extract_files:
    file_id bigint, record_no bigint, table_name string, field_values array<string>

refused_extract_files:
    file_id bigint, delivery_id bigint, table_name string, missing_columns string

check_deliveries:
    delivery_id bigint, table_name string, file_id bigint, status string, record_count bigint,
    missing_columns string

load_inbox:
    delivery_id bigint, table_name string, status string, rows_loaded bigint, rows_stored bigint,
    rows_surviving bigint

check_f101_files:
    file_id bigint, verdict string, record_count bigint

f101_file_identities:
    file_id bigint, to_date date, ledger_account string, characteristic string, rule_name string,
    difference decimal(38,8)

f101_revision_diff:
    file_id bigint, previous_file_id bigint, to_date date, ledger_account string,
    characteristic string, column_name string, change string, old_value decimal(23,8),
    new_value decimal(23,8)

consolidated_branch_f101:
    to_date date, ledger_account string, characteristic string, file_count bigint,
    balance_in_rub decimal(38,8), balance_in_val decimal(38,8), balance_in_total decimal(38,8),
    turn_deb_rub decimal(38,8), turn_deb_val decimal(38,8), turn_deb_total decimal(38,8),
    turn_cre_rub decimal(38,8), turn_cre_val decimal(38,8), turn_cre_total decimal(38,8),
    balance_out_rub decimal(38,8), balance_out_val decimal(38,8), balance_out_total decimal(38,8)

double_entry_check:
    oper_date date, posting_count bigint, unvalued_count bigint, unbalanced_count bigint,
    debet_rub decimal(38,2), credit_rub decimal(38,2), difference decimal(38,2)

dropped_legs:
    oper_date date, account_rk bigint, reason string, leg_count bigint, credit_amount decimal(38,2),
    debet_amount decimal(38,2)

check_turnover_constraints:
    on_date date, account_rk bigint, problem string, version_count bigint, leg_count bigint

rate_fallback_exposure:
    on_date date, currency_rk bigint, reason string, account_count bigint,
    credit_amount decimal(38,2), debet_amount decimal(38,2), last_known_rate decimal(18,8)

rate_spike_exposure:
    on_date date, currency_rk bigint, rate decimal(18,8), previous_rate decimal(18,8),
    account_count bigint, turnover_rub decimal(38,2), overstated_rub decimal(38,2)

reversal_matches:
    oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount decimal(18,2),
    debet_amount decimal(18,2), copies bigint, mirror_count bigint, first_mirror_date date

monetary_unit_sample:
    draw_no int, oper_date date, debet_account_rk bigint, credit_account_rk bigint,
    debet_amount decimal(18,2), amount_rub decimal(28,2)

snapshot_reconciliation:
    on_date date, account_rk bigint, snapshot_balance decimal(18,2), mart_balance decimal(18,2),
    difference decimal(38,2), status string

account_version_audit:
    account_rk bigint, data_actual_date date, issue string, day_count bigint

account_reference_audit:
    account_rk bigint, data_actual_date date, issue string

monthly_account_turnover:
    account_rk bigint, month_start date, active_days bigint, debet_rub decimal(38,2),
    credit_rub decimal(38,2), change_rub decimal(38,2)

top_accounts_by_turnover:
    month_start date, ledger_account string, place int, account_rk bigint,
    turnover_rub decimal(38,2), share double

ledger_correspondence:
    month_start date, debet_ledger string, credit_ledger string, posting_count bigint,
    debet_rub decimal(38,2), credit_rub decimal(38,2)

account_statement:
    account_rk bigint, entry_no bigint, oper_date date, side string, other_account_rk bigint,
    amount decimal(18,2), running_net decimal(38,2)

currency_position:
    on_date date, currency_rk bigint, account_count bigint, active_balance decimal(38,2),
    passive_balance decimal(38,2), net_position decimal(38,2), net_position_rub decimal(38,2)

average_daily_balance:
    account_rk bigint, month_start date, days_in_force bigint, average_rub decimal(18,2),
    min_rub decimal(18,2), max_rub decimal(18,2)

negative_balance_spells:
    account_rk bigint, first_day date, last_day date, day_count bigint,
    lowest_balance decimal(18,2), lowest_day date

balance_intervals:
    account_rk bigint, first_day date, last_day date, balance_out decimal(18,2),
    balance_out_rub decimal(18,2)

fx_revaluation:
    on_date date, account_rk bigint, currency_rk bigint, balance_out decimal(18,2),
    balance_out_rub decimal(18,2), rate decimal(18,8), revalued_rub decimal(38,2),
    difference decimal(38,2)

dormant_accounts:
    account_rk bigint, last_leg_date date, idle_days bigint, balance_out decimal(18,2),
    balance_out_rub decimal(18,2)

run_log:
    run_no int, dag_id string, task_id string, status string, rows_loaded bigint, note string,
    finished boolean

stale_mart_days:
    on_date date, turnover_at timestamp, balance_at timestamp, state string

run_log_summary:
    run_day date, dag_id string, task_id string, run_count bigint, succeeded bigint, failed bigint,
    unfinished bigint, rows_loaded bigint, longest_micros bigint

stream_account_balances:
    account_rk bigint, balance_out decimal(18,2), balance_out_rub decimal(18,2)

stream_f101_imports:
    delivery_id bigint, file_name string, file_id bigint, from_date date, to_date date,
    chapter string, ledger_account string, characteristic string, balance_in_rub decimal(23,8),
    balance_in_val decimal(23,8), balance_in_total decimal(23,8), turn_deb_rub decimal(23,8),
    turn_deb_val decimal(23,8), turn_deb_total decimal(23,8), turn_cre_rub decimal(23,8),
    turn_cre_val decimal(23,8), turn_cre_total decimal(23,8), balance_out_rub decimal(23,8),
    balance_out_val decimal(23,8), balance_out_total decimal(23,8)

account_clusters:
    account_rk bigint, cluster_id bigint, cluster_size bigint

trace_unknown_funds:
    account_rk bigint, first_reached date, min_hops int

account_flow_rank:
    account_rk bigint, score double

approx_active_accounts:
    oper_date date, posting_count bigint, day_accounts bigint, trailing_accounts bigint

approx_amount_quantiles:
    ledger_account string, side string, leg_count bigint, p50 decimal(28,2), p90 decimal(28,2),
    p99 decimal(28,2)

approx_busy_accounts:
    account_rk bigint, leg_estimate bigint, total_legs bigint

forecast_ledger_turnover:
    ledger_account string, on_date date, forecast_rub double

unusual_debits:
    oper_date date, debet_account_rk bigint, credit_account_rk bigint, debet_amount decimal(18,2),
    copies bigint, score double

posting_anomaly_scores:
    oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount decimal(18,2),
    debet_amount decimal(18,2), debet_ledger string, credit_ledger string, pair_surprise double,
    size_surprise double, timing_surprise double, counterparty_surprise double, anomaly_score double

account_segments:
    account_rk bigint, leg_count bigint, segment int, distance double

predict_account_side:
    account_rk bigint, label int, role string, p_active double
"""

RESULT_SCHEMAS = {
    query: " ".join(columns.split())
    for queries, _, columns in (
        spec.partition(":") for spec in _RESULT_SCHEMA_SPECS.split("\n\n")
    )
    for query in queries.split()
}
