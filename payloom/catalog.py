"""Registry of the queries that run on a directory of source tables, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from payloom.analytics import cash, cost, distribution, revaluation, sketches, workforce
from payloom.audit import (
    completeness,
    identities,
    outliers,
    pay_rules,
    reconciliation,
    sampling,
)
from payloom.incremental import changes, history, live_marts, movements, upsert
from payloom.learning import (
    anomalies,
    bands,
    expected_salary,
    failure_risk,
    forecast,
    segments,
)
from payloom.models import enriched, marts, staging
from payloom.payroll import (
    calculation,
    calendar,
    journal,
    payouts,
    requests,
    statements,
)
from payloom.plans import archive, build, export, intake, publish, purge
from payloom.quality import calendar_rules, findings, profile, suite
from payloom.sources import deliveries, input_gate
from payloom.streaming import activity, ingest, monitor, settlement, upserts

_FUNCTIONS = (
    deliveries.read_employee_files,
    deliveries.quarantine_transaction_lines,
    deliveries.file_header_drift,
    input_gate.validate_input_files,
    enriched.int_payroll_enriched,
    marts.payroll_summary,
    marts.country_totals,
    staging.stg_employees,
    staging.stg_pay_periods,
    staging.stg_transactions,
    archive.compact_transaction_archive,
    build.build_models,
    build.model_catalog,
    export.export_source_files,
    intake.office_delivery_intake,
    publish.gated_publish,
    purge.personal_data_purge,
    calculation.pay_calculation,
    calendar.pay_calendar_extend,
    requests.pay_request_problems,
    requests.requested_versus_paid,
    payouts.payout_batches,
    journal.payroll_journal,
    statements.employee_year_to_date,
    statements.annual_pay_statements,
    calendar_rules.calendar_checks,
    findings.duplicate_values,
    findings.missing_value_rows,
    findings.unaccepted_values,
    findings.orphan_transactions,
    profile.column_profile,
    suite.quality_suite,
    changes.employee_reload_diff,
    changes.totals_restatement,
    changes.load_audit,
    changes.status_transitions,
    history.employee_history,
    history.payments_as_of,
    live_marts.incremental_summary_refresh,
    movements.workforce_movements,
    upsert.transactions_upsert,
    completeness.duplicate_payments,
    completeness.missed_payments,
    completeness.failed_payment_recovery,
    identities.similar_employee_pairs,
    identities.employee_identity_groups,
    outliers.pay_outliers,
    pay_rules.pay_rule_breaches,
    pay_rules.ineligible_payments,
    pay_rules.period_cutoff_check,
    reconciliation.mart_reconciliation,
    reconciliation.join_fanout_audit,
    sampling.audit_sample,
    cash.funding_by_currency,
    cash.pending_aging,
    cash.payment_timeliness,
    cost.payroll_cube,
    cost.period_cost_bridge,
    cost.monthly_accrual,
    distribution.top_earners,
    distribution.net_pay_percentiles,
    distribution.salary_position,
    distribution.pay_inequality,
    revaluation.currency_revaluation,
    sketches.approx_headcount_rollup,
    sketches.approx_pay_quantiles,
    sketches.frequent_payees,
    workforce.rolling_headcount,
    workforce.hire_cohort_retention,
    workforce.pay_spells,
    anomalies.payment_anomaly_ranking,
    bands.salary_bands,
    expected_salary.salary_model,
    failure_risk.payment_failure_model,
    forecast.payroll_forecast,
    segments.employee_pay_segments,
    activity.stream_failure_windows,
    activity.stream_payment_runs,
    ingest.stream_file_ingest,
    ingest.stream_enrich,
    ingest.stream_drop_resends,
    monitor.stream_quality_monitor,
    settlement.stream_pending_settlement,
    upserts.stream_country_totals,
    upserts.stream_employee_upsert,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    function.__name__: function for function in _FUNCTIONS
}
