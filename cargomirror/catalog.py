"""Registry of read-only jobs that query a source and return a DataFrame, keyed by CLI name."""

from cargomirror.audits import (
    backlog,
    duplicates,
    estimates,
    lateness,
    links,
    profile,
    reconciliation,
)
from cargomirror.forecasts import durations
from cargomirror.previews import rows, values
from cargomirror.reports import jobs, payables, receivables, shipments

AUDITS = (
    backlog.resume_points,
    backlog.next_batch_slots,
    backlog.next_job_page,
    profile.cleansing_profile,
    duplicates.superseded_documents,
    duplicates.key_spelling_variants,
    duplicates.duplicate_vendor_invoices,
    links.lookup_match_audit,
    links.orphan_lines,
    links.jobs_certainly_absent,
    lateness.late_headers,
    lateness.late_lines,
    reconciliation.finance_control_totals,
    reconciliation.invoice_line_reconciliation,
    reconciliation.job_cost_reconciliation,
    reconciliation.ledger_document_reconciliation,
)

REPORTS = (
    jobs.job_profit_by_month,
    jobs.job_billing_summary,
    jobs.customer_cost_breakdown,
    shipments.shipment_register,
    shipments.air_export_lane_margin,
    shipments.sea_container_volume,
    shipments.sea_transit_times,
    shipments.export_customs_coverage,
    shipments.consolidation_groups,
    receivables.top_customers,
    receivables.invoice_settlement,
    receivables.receivables_aging,
    receivables.ledger_running_balance,
    receivables.receipts_by_month,
    receivables.invoice_adjustment_chains,
    payables.vendor_payables,
    payables.vat_by_month,
)

ESTIMATES = (
    estimates.approx_key_counts,
    estimates.approx_cost_quantiles,
    estimates.approx_heavy_keys,
    durations.predict_sea_transit,
    durations.predict_days_to_pay,
)

PREVIEWS = (
    rows.cost_lines_as_read,
    rows.import_routes,
    rows.ledger_backlog,
    rows.undeleted_jobs,
    rows.approvals_with_booking,
    rows.cargo_with_bill_number,
    rows.waybills_with_cost_sheets,
    rows.lines_of_current_receipts,
    rows.unseen_jobs,
    rows.header_batch_sizes,
    rows.newest_invoice_versions,
    rows.newest_export_waybills,
    rows.numbered_cost_lines,
    rows.invoice_lines_in_order,
    values.cleansed_descriptions,
    values.cleansed_sailing_dates,
    values.defaulted_job_types,
    values.defaulted_job_dates,
    values.defaulted_weights,
    values.stored_cost_amounts,
)

READ_ONLY_JOBS = {
    job.__name__: job for job in (*AUDITS, *REPORTS, *ESTIMATES, *PREVIEWS)
}
