"""Registry of all batch jobs over the input tables, keyed by job name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillgate.plans.audits import arrivals, funnel, invoices, labels, lookup_ids, prices
from tillgate.plans.estimates import fact, source
from tillgate.plans.marts import refresh, revenue
from tillgate.plans.master import changes, files, users
from tillgate.plans.models import categories, forecast, segments
from tillgate.plans.retail import catch_up, loads, maintenance, transform
from tillgate.plans.toll import archives, consolidation, quality, records

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        loads.retail_initial_load,
        loads.retail_daily_load,
        loads.retail_auto_load,
        loads.retail_stage_transactions,
        loads.retail_append_new_invoices,
        catch_up.retail_backfill_days,
        catch_up.retail_daily_run_reports,
        catch_up.retail_undo_load,
        transform.enrich_transactions,
        transform.dedup_transactions,
        transform.validate_transactions,
        maintenance.fact_merge_corrections,
        maintenance.fact_relabel,
        maintenance.fact_restore_labels,
        maintenance.fact_compact_reloads,
        files.read_master_sheets,
        files.read_gender_xml,
        users.read_user_documents,
        users.audit_user_responses,
        users.upsert_user_directory,
        changes.upsert_master_dimensions,
        changes.master_cumulative_upsert,
        changes.master_label_history,
        changes.master_change_report,
        refresh.retail_gender_mart,
        refresh.retail_mart_preview,
        refresh.mart_incremental_refresh,
        revenue.mart_revenue_by_dimension,
        revenue.mart_daily_mall_revenue,
        revenue.mart_customer_revenue,
        revenue.mart_top_customers,
        revenue.mart_revenue_subtotals,
        arrivals.audit_missing_sources,
        arrivals.audit_late_transactions,
        arrivals.audit_daily_volume,
        invoices.find_new_invoice_rows,
        invoices.audit_invoice_conflicts,
        invoices.audit_skipped_invoices,
        lookup_ids.audit_dimension_keys,
        lookup_ids.audit_unmatched_ids,
        labels.audit_label_drift,
        labels.audit_stale_labels,
        labels.recode_label_variants,
        prices.propose_price_repairs,
        funnel.retail_load_funnel,
        archives.toll_archive_etl,
        archives.toll_unpack_archives,
        archives.toll_repeated_archives,
        consolidation.toll_extract_vehicle_fields,
        consolidation.toll_extract_plaza_fields,
        consolidation.toll_extract_payment_fields,
        consolidation.toll_consolidate_lines,
        quality.toll_delivery_audit,
        quality.toll_malformed_lines,
        quality.toll_alignment_audit,
        quality.toll_realign_by_record,
        records.toll_typed_records,
        records.toll_plaza_hourly_traffic,
        records.toll_payment_mix,
        records.toll_repeated_passages,
        source.approx_source_profile,
        source.approx_hot_keys,
        fact.approx_distinct_customers,
        fact.approx_amount_quantiles,
        fact.approx_invoice_prefilter,
        segments.customer_segments,
        forecast.forecast_gender_revenue,
        categories.predict_missing_category,
    )
}
