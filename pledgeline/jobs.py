"""Job registry, keyed by name. Each job takes a SparkSession and a source directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pledgeline.loads import catalog, exports, publishing, snapshots, staging
from pledgeline.models import (
    adjusted_rates,
    late_risk,
    promise_days,
    supplier_segments,
    volume_forecast,
)
from pledgeline.plans import (
    business_days,
    cadence,
    collateral,
    facts,
    purchase_delay,
    reservations,
    responsibility,
    verdicts,
)
from pledgeline.quality import audit, consistency, drift, scope, validation
from pledgeline.reports import (
    early_warning,
    estimates,
    lead_times,
    partners,
    promise_rates,
    purchases,
    rule_studies,
    warehouses,
)
from pledgeline.stated_sql import list_reference_queries
from pledgeline.streaming import allocations, orders

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        business_days.business_days,
        business_days.contract_due_dates,
        facts.stage_durations,
        reservations.first_reservation,
        cadence.late_line_cadence,
        cadence.next_supplier_slot,
        purchase_delay.oa_delay_cause,
        purchase_delay.oa_delay_all_stores,
        collateral.collateral_supply,
        collateral.collateral_it,
        collateral.culprit_supplier_impact,
        responsibility.sales_it_rules,
        responsibility.supply_rules,
        responsibility.warehouse_rules,
        responsibility.transport_rules,
        responsibility.line_responsibility,
        verdicts.late_orders,
        verdicts.promise_lines,
        snapshots.oms_partitioned_landing,
        snapshots.oms_order_merge,
        snapshots.oms_line_history,
        staging.staging_upsert,
        publishing.promise_publish,
        publishing.promise_window_refresh,
        publishing.promise_incremental_refresh,
        publishing.promise_backfill,
        catalog.promise_catalog_insert,
        exports.party_late_extracts,
        early_warning.promise_early_warning,
        promise_rates.responsibility_by_month,
        promise_rates.weekly_promise_rate,
        promise_rates.lateness_depth_totals,
        promise_rates.late_order_blame,
        rule_studies.cutoff_grace_comparison,
        rule_studies.retired_rules_comparison,
        rule_studies.rule_shadowing,
        rule_studies.verdict_changes,
        warehouses.fifo_overtaken_shipments,
        warehouses.overdue_backlog_daily,
        warehouses.warehouse_incident_spells,
        warehouses.top_late_articles,
        partners.carrier_scorecard,
        partners.supplier_scorecard,
        partners.supply_late_signs,
        purchases.unreserved_line_aging,
        purchases.reservation_moves,
        purchases.purchase_linked_orders,
        lead_times.promised_lead_times,
        lead_times.holiday_exposure,
        estimates.approx_late_order_counts,
        estimates.approx_delivery_quantiles,
        estimates.approx_heavy_late_articles,
        validation.source_validation,
        scope.order_code_scope,
        scope.order_line_scope,
        consistency.staging_oms_reconciliation,
        consistency.late_release_flag_check,
        consistency.lateness_flag_check,
        consistency.cadence_gaps,
        consistency.order_line_count_check,
        consistency.verdict_fanout,
        drift.staging_flag_drift,
        audit.audit_late_counts,
        audit.audit_order_lookup,
        audit.audit_sample,
        audit.audit_sample_lines,
        allocations.stream_allocation_landing,
        allocations.stream_first_reservation,
        allocations.stream_unreserved_in_hour,
        orders.stream_cutoff_misses,
        orders.stream_order_status,
        orders.stream_promise_publish,
        adjusted_rates.adjusted_late_rates,
        late_risk.late_risk_model,
        promise_days.promise_days_model,
        supplier_segments.supplier_segments,
        volume_forecast.warehouse_volume_forecast,
    )
}

# Load and streaming jobs whose reference query has a different name from the job.
_SQL_STATEMENT_ALIASES = {
    "promise_publish": "promise_lines",
    "stream_allocation_landing": "distinct_allocations",
    "stream_first_reservation": "first_reservation",
    "stream_unreserved_in_hour": "unreserved_in_hour",
    "stream_cutoff_misses": "cutoff_misses",
    "stream_order_status": "order_status",
    "stream_promise_publish": "published_verdicts",
}


def get_jobs_with_sql() -> dict[str, str]:
    """Map job names to query names, for jobs whose output with default parameters has reference SQL."""
    query_names = set(list_reference_queries())
    return {
        job: query_name
        for job in JOBS
        if (query_name := _SQL_STATEMENT_ALIASES.get(job, job)) in query_names
    }
