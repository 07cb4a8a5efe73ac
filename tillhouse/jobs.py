"""Registry of jobs by name. Each job takes a SparkSession and its input tables and returns a DataFrame."""

from tillhouse.lake.backfill import minute_totals_backfill, silver_rebuild_from_archive
from tillhouse.lake.maintenance import silver_compaction, silver_dedup, silver_reenrich
from tillhouse.lake.replay import silver_replay_messages
from tillhouse.models.churn import customer_churn_scores
from tillhouse.models.elasticity import price_elasticity
from tillhouse.models.forecast import store_sales_forecast
from tillhouse.models.recommendations import product_recommendations
from tillhouse.models.segments import customer_segments
from tillhouse.quality.messages import (
    message_schema_drift,
    receipt_total_check,
    redelivered_sales,
)
from tillhouse.quality.silver import (
    gold_rejects,
    silver_key_violations,
    silver_orphan_keys,
    silver_quality_report,
)
from tillhouse.quality.timeliness import arrival_delay_by_store, late_lines_audit
from tillhouse.quality.warehouse import (
    card_spelling_variants,
    live_warehouse_gap,
    silver_gold_reconciliation,
    warehouse_integrity_audit,
)
from tillhouse.reports.baskets import (
    basket_size_distribution,
    frequent_product_sets,
    product_affinity_groups,
    product_anchor_rank,
    product_pair_rules,
)
from tillhouse.reports.customers import (
    customer_cohort_retention,
    customer_monthly_flow,
    customer_rfm_scores,
    sales_by_customer,
)
from tillhouse.reports.dashboard import (
    dashboard_kpi_history,
    dashboard_kpis,
    dashboard_store_ranking,
)
from tillhouse.reports.estimates import (
    approx_customers_rollup,
    approx_frequent_customers,
    approx_sale_value_percentiles,
)
from tillhouse.reports.products import (
    product_abc_classes,
    product_price_periods,
    store_stalled_products,
    top_products_per_store,
)
from tillhouse.reports.sales import sales_by_category_month, sales_by_place, star_cube
from tillhouse.reports.stores import (
    store_daily_trend,
    store_hourly_traffic,
    store_monthly_growth,
    store_sales_outliers,
    store_weekday_pivot,
)
from tillhouse.streaming.alerts import card_in_two_cities_stream, store_silences_stream
from tillhouse.streaming.layers import (
    bronze_schema_upgrade_stream,
    bronze_stream,
    message_quarantine_stream,
    raw_message_archive_stream,
    silver_fresh_products_stream,
    silver_stream,
)
from tillhouse.streaming.live import (
    live_metrics_upsert_stream,
    messages_to_dashboard_stream,
    sales_stream_job,
)
from tillhouse.streaming.offers import checkout_offers_stream
from tillhouse.streaming.redelivery import deduplicated_totals_stream
from tillhouse.streaming.serving import sales_to_date_stream
from tillhouse.streaming.totals import (
    approx_live_shoppers_stream,
    category_sliding_sales_stream,
    hourly_top_products_stream,
    late_lines_dropped_stream,
    live_totals_update_feed,
    store_minute_totals_stream,
)
from tillhouse.streaming.visits import customer_visits_stream
from tillhouse.warehouse.erasure import lapsed_customer_erasure
from tillhouse.warehouse.export import gold_open_tables, wide_sales_export
from tillhouse.warehouse.loads import (
    dim_customers_load,
    dim_date_load,
    fact_sales_load,
    fact_sales_load_whole_sales,
    gold_load_catalog,
    gold_load_database,
    gold_load_job,
    messages_to_gold,
    rejected_lines_retry,
)
from tillhouse.warehouse.merges import (
    dim_products_upsert,
    fact_sales_restate,
    gold_continuous_load_stream,
)
from tillhouse.warehouse.setup import warehouse_init
from tillhouse.warehouse.summary import daily_store_summary_merge

JOBS = {
    job.__name__: job
    for job in (
        sales_stream_job,
        bronze_stream,
        silver_stream,
        store_minute_totals_stream,
        live_metrics_upsert_stream,
        late_lines_dropped_stream,
        messages_to_dashboard_stream,
        live_totals_update_feed,
        raw_message_archive_stream,
        message_quarantine_stream,
        bronze_schema_upgrade_stream,
        silver_fresh_products_stream,
        deduplicated_totals_stream,
        category_sliding_sales_stream,
        hourly_top_products_stream,
        customer_visits_stream,
        store_silences_stream,
        card_in_two_cities_stream,
        approx_live_shoppers_stream,
        warehouse_init,
        gold_load_job,
        dim_date_load,
        dim_customers_load,
        fact_sales_load,
        fact_sales_load_whole_sales,
        gold_load_database,
        gold_load_catalog,
        messages_to_gold,
        rejected_lines_retry,
        fact_sales_restate,
        gold_continuous_load_stream,
        daily_store_summary_merge,
        dim_products_upsert,
        wide_sales_export,
        gold_open_tables,
        lapsed_customer_erasure,
        silver_replay_messages,
        sales_to_date_stream,
        checkout_offers_stream,
        silver_dedup,
        silver_compaction,
        silver_reenrich,
        silver_rebuild_from_archive,
        minute_totals_backfill,
        message_schema_drift,
        receipt_total_check,
        redelivered_sales,
        silver_key_violations,
        silver_orphan_keys,
        gold_rejects,
        silver_quality_report,
        silver_gold_reconciliation,
        warehouse_integrity_audit,
        live_warehouse_gap,
        card_spelling_variants,
        late_lines_audit,
        arrival_delay_by_store,
        dashboard_kpis,
        dashboard_store_ranking,
        dashboard_kpi_history,
        star_cube,
        sales_by_place,
        sales_by_category_month,
        sales_by_customer,
        store_weekday_pivot,
        store_hourly_traffic,
        store_daily_trend,
        store_monthly_growth,
        store_sales_outliers,
        top_products_per_store,
        product_abc_classes,
        product_price_periods,
        store_stalled_products,
        basket_size_distribution,
        product_pair_rules,
        customer_rfm_scores,
        customer_cohort_retention,
        customer_monthly_flow,
        approx_customers_rollup,
        approx_sale_value_percentiles,
        approx_frequent_customers,
        frequent_product_sets,
        product_affinity_groups,
        product_anchor_rank,
        store_sales_forecast,
        customer_segments,
        customer_churn_scores,
        product_recommendations,
        price_elasticity,
    )
}
