"""Job registry. Each job takes a session and its table locations, and returns a DataFrame."""

from orderloom.audits import merges as merge_audits
from orderloom.audits import sources as source_audits
from orderloom.audits import staged as staged_audits
from orderloom.audits import warehouse as warehouse_audits
from orderloom.customers import clusters, golden_record, matching
from orderloom.mart import (
    changes,
    delta,
    favourites,
    maintenance,
    order_grain,
    preview,
    refresh,
    report,
)
from orderloom.models import (
    completion_time,
    forecast,
    product_type,
    recommendation,
    repeat_purchase,
    segments,
)
from orderloom.network import craftsmen as network
from orderloom.plans import corrections, deliveries, load, nightly
from orderloom.reports import buyers, craftsmen, estimates, fulfilment, revenue
from orderloom.sources import extracts, views
from orderloom.staging import conform, consolidate, landing, validation
from orderloom.storage import tables
from orderloom.streaming import feeds, upserts
from orderloom.streaming import reports as live_reports
from orderloom.warehouse import dimensions, fact, history, identity, onboarding, prices

_ALL_JOBS = (
    nightly.sources_to_report,
    nightly.catalog_nightly_load,
    load.load_warehouse,
    deliveries.load_pending_deliveries,
    corrections.collapse_duplicate_dimensions,
    corrections.recover_missing_dimensions,
    tables.compact_table,
    views.run_sql,
    # Staging
    consolidate.consolidate_sources,
    conform.conform_wide_source,
    conform.conform_two_table_source,
    conform.conform_normalized_source,
    conform.conform_external_source,
    landing.append_order_feeds,
    landing.append_partial_columns,
    validation.validate_staged_orders,
    extracts.ingest_extract,
    # Warehouse
    onboarding.onboard_external_source,
    dimensions.merge_craftsman_dim,
    dimensions.merge_customer_dim,
    dimensions.merge_product_dim,
    fact.resolve_fact_keys,
    fact.merge_order_fact,
    prices.update_product_prices,
    identity.assign_identity,
    history.customer_address_history,
    history.product_price_history,
    # Mart
    report.customer_monthly_report,
    order_grain.customer_mart_as_written,
    order_grain.customer_order_metrics,
    favourites.customer_favourites,
    favourites.rank_categories,
    favourites.rank_craftsmen,
    favourites.monthly_favourites_with_ties,
    # Mart refresh and maintenance
    refresh.refresh_mart,
    preview.preview_mart_refresh,
    preview.split_delta,
    preview.recompute_existing_customers,
    preview.recompute_new_customers,
    changes.extract_warehouse_delta,
    changes.advance_watermark,
    delta.extract_mart_delta,
    delta.split_delta_by_marker,
    maintenance.mart_change_feed,
    maintenance.backfill_report_periods,
    maintenance.repair_mart_drift,
    # Audits
    source_audits.check_constraints,
    source_audits.join_loss_audit,
    source_audits.source_column_profile,
    staged_audits.source_overlap,
    staged_audits.source_id_collisions,
    staged_audits.upsert_conflict_audit,
    warehouse_audits.warehouse_orphan_audit,
    warehouse_audits.source_warehouse_reconciliation,
    warehouse_audits.mart_reconciliation,
    warehouse_audits.load_lag_audit,
    merge_audits.fact_overwrite_audit,
    merge_audits.duplicate_dimension_keys,
    # Customer identity
    golden_record.customer_golden_record,
    matching.match_external_customers,
    clusters.customer_identity_clusters,
    # Reports
    revenue.platform_revenue_rollup,
    revenue.product_revenue_abc,
    revenue.price_restatement,
    fulfilment.daily_order_backlog,
    fulfilment.overdue_open_orders,
    fulfilment.completion_time_percentiles,
    craftsmen.craftsman_monthly_report,
    craftsmen.top_craftsmen_per_category,
    buyers.customer_spend_trend,
    buyers.cohort_retention,
    buyers.customer_rfm_scores,
    buyers.age_band_category_report,
    estimates.approx_active_customers,
    estimates.approx_spend_quantiles,
    estimates.approx_heavy_keys,
    estimates.approx_customer_overlap,
    # Network
    network.craftsman_affinity,
    network.craftsman_influence,
    network.craftsman_communities,
    # Models
    completion_time.predict_completion_days,
    product_type.predict_product_type,
    repeat_purchase.predict_repeat_purchase,
    recommendation.recommend_craftsmen,
    forecast.forecast_category_orders,
    segments.customer_segments,
    # Streaming
    feeds.stream_consolidate_sources,
    feeds.stream_double_reported_orders,
    upserts.stream_order_status_upsert,
    upserts.stream_customer_upsert,
    live_reports.stream_refresh_mart,
    live_reports.stream_rolling_platform_fee,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
