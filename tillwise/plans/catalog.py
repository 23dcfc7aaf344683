"""Runnable queries: each takes a SparkSession and the folder holding the raw
tables (``shop_orders.parquet`` and the rest) and returns its table as a
DataFrame, built from the whole input with the default run parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import scratch_path
from tillwise.params import RunParams
from tillwise.plans import customers, dashboard, history, insights, jobs, learning, quality, settings_rules, staging
from tillwise.plans.model import Model
from tillwise.plans.warehouse import orders_with_totals
from tillwise.sources.raw import read_raw_table
from tillwise.sources.sinks import read_table
from tillwise.streaming.staged import ORDER_ITEMS, ORDERS, export_pattern, latest_table, stream_stage
from tillwise.streaming.staged import stream_daily_orders as streaming_daily


def model(spark: SparkSession, source_dir: str, params: RunParams = RunParams()) -> Model:
    return Model.from_raw(spark, source_dir, params)


def keyless_model(spark: SparkSession, source_dir: str) -> Model:
    """For queries that do not return ``customer_sk``: customers are not numbered."""
    return Model.from_raw(spark, source_dir, number_customers=False)


def staged_model(spark: SparkSession, source_dir: str) -> Model:
    """For checks that read the staged tables many times: each is cleaned and written once."""
    return jobs.stage_once(model(spark, source_dir), scratch_path(spark, "staged"))


# staging
def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).stg_orders


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).stg_customers


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).stg_order_items


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged products; a negative measure or a repeated product stops the job."""
    root = scratch_path(spark, "staged")
    jobs.stage_tables({"shop_products": read_raw_table(spark, source_dir, "shop_products")}, root)
    return read_table(spark, root, "stg_products")


def stg_category_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).stg_category_translation


# dimensions and facts
def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).dim_products


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).dim_date


def fct_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).fct_sales


def fct_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).fct_order_items


# marts and analytics
def mart_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).mart_monthly_sales


def analytics_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).analytics_monthly_revenue


def mart_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).mart_product_sales


def analytics_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).analytics_product_performance


def analytics_customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).analytics_customer_rfm


def analytics_customer_risk_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).analytics_customer_risk_scoring


def rfm_five_is_best(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).rfm_five_is_best


# linked accounts
def customer_account_map(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return customers.customer_account_map(m.raw["shop_customers"], m.stg_customers, m.stg_orders)


def linked_customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    activity = customers.linked_activity(m.raw["shop_customers"], m.stg_orders, m.stg_order_items, m.dim_customers)
    return customers.customer_rfm(activity, m.params)


# dashboard
def kpi_total_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.kpi_total_customers(model(spark, source_dir).stg_customers)


def kpi_avg_risk_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.kpi_avg_risk_score(keyless_model(spark, source_dir).analytics_customer_risk_scoring)


def kpi_critical_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.kpi_critical_customers(keyless_model(spark, source_dir).analytics_customer_risk_scoring)


def kpi_total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.kpi_total_revenue(model(spark, source_dir).analytics_monthly_revenue)


def kpi_avg_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.kpi_avg_order_value(model(spark, source_dir).analytics_monthly_revenue)


def segment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.segment_distribution(keyless_model(spark, source_dir).analytics_customer_rfm)


def risk_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.risk_histogram(keyless_model(spark, source_dir).analytics_customer_risk_scoring)


def risk_category_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.risk_category_breakdown(keyless_model(spark, source_dir).analytics_customer_risk_scoring)


def risk_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    m = keyless_model(spark, source_dir)
    return dashboard.risk_detail(m.analytics_customer_risk_scoring, m.dim_customers)


def segment_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    m = keyless_model(spark, source_dir)
    return dashboard.segment_performance(m.analytics_customer_rfm, m.analytics_customer_risk_scoring)


def segment_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.segment_revenue_share(keyless_model(spark, source_dir).analytics_customer_rfm)


def revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.revenue_trend(model(spark, source_dir).analytics_monthly_revenue)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.top_customers(keyless_model(spark, source_dir).analytics_customer_risk_scoring)


def current_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.current_month_revenue(model(spark, source_dir).analytics_monthly_revenue)


def mom_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.mom_growth(model(spark, source_dir).analytics_monthly_revenue)


def customer_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return dashboard.customer_slice(m.dim_customers, m.analytics_customer_rfm, m.analytics_customer_risk_scoring)


# settings-file scoring rules
def rfm_threshold_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return settings_rules.rfm_threshold_flags(keyless_model(spark, source_dir).rfm_base)


def rfm_pattern_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return settings_rules.rfm_pattern_segments(keyless_model(spark, source_dir).analytics_customer_rfm)


def customer_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    m = keyless_model(spark, source_dir)
    return settings_rules.customer_tiers(m.dim_customers, m.params.as_of)


def weighted_risk_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    m = keyless_model(spark, source_dir)
    return settings_rules.weighted_risk_alerts(settings_rules.customer_tiers(m.dim_customers, m.params.as_of))


# data quality
def check_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_duplicate_customers(read_raw_table(spark, source_dir, "shop_customers"))


def check_duplicate_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_duplicate_products(read_raw_table(spark, source_dir, "shop_products"))


def check_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_order_dates(model(spark, source_dir).stg_orders)


def row_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows after each cleaning step, counted while the staging job runs."""
    root = scratch_path(spark, "staged")
    jobs.load_staging(spark, source_dir, root)
    return read_table(spark, root, "stg_row_count_audit")


def check_table_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return quality.check_table_rules(m.raw, m.params)


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_constraints(staged_model(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_keys(staged_model(spark, source_dir))


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    report = quality.data_quality_report(staged_model(spark, source_dir))
    return jobs.write_report(report, scratch_path(spark, "reports"), "data_quality_report")


def rejected_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return jobs.write_report(quality.rejected_rows(m.raw, m.params), scratch_path(spark, "reports"), "rejected_rows_report")


def reconcile_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.reconcile_revenue(staged_model(spark, source_dir))


# further analyses
def delivery_performance_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    m = keyless_model(spark, source_dir)
    return insights.delivery_performance_by_state(m.sales_rows, m.dim_customers, m.stg_orders)


def category_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return insights.category_month_revenue(m.stg_order_items, m.product_categories, m.stg_orders)


def seller_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.seller_revenue(model(spark, source_dir).stg_order_items)


def seller_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return insights.seller_month_revenue(m.stg_order_items, m.stg_orders)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    m = keyless_model(spark, source_dir)
    return insights.customer_cohort_retention(m.dim_customers, m.stg_orders)


def approx_distinct_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.approx_distinct_buyers_by_month(model(spark, source_dir).stg_orders)


def approx_spend_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.approx_spend_percentiles(keyless_model(spark, source_dir).dim_customers)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return insights.approx_top_products(m.stg_order_items, m.stg_products)


def seller_dispatch_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return insights.seller_dispatch_punctuality(m.stg_order_items, m.stg_orders)


def category_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return insights.category_affinity(m.stg_order_items, m.product_categories, m.stg_orders)


# earlier moments
def monthly_revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return history.monthly_revenue_restatements(m.raw["shop_orders"], m.raw["shop_order_items"], m.stg_customers, m.params)


def risk_category_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who moved between risk categories each month; the snapshots are written as a table."""
    m = model(spark, source_dir)
    snapshots = history.risk_snapshots(m.stg_orders, m.stg_order_items, m.stg_customers, m.params)
    return history.risk_category_moves(jobs.write_report(snapshots, scratch_path(spark, "history"), "customer_risk_snapshots"))


# learned models
def orders_by_person(m: Model) -> DataFrame:
    """Staged orders of kept accounts with their person and order value (0 without lines)."""
    orders = orders_with_totals(m.stg_orders, m.stg_order_items).join(
        m.stg_customers.select("customer_id", "customer_unique_id"), "customer_id"
    )
    return orders.select(
        "customer_unique_id",
        "order_purchase_timestamp",
        F.coalesce("total_order_value", F.lit(0)).alias("order_value"),
    )


def churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return learning.churn_model(orders_by_person(m), m.params.as_of)


def churn_model_holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy of the churn model on the last 90 days, with people's orders under all their accounts."""
    m = model(spark, source_dir)
    owners = customers.account_owner(m.raw["shop_customers"])
    orders = orders_with_totals(m.stg_orders, m.stg_order_items).join(owners, "customer_id")
    value = F.coalesce("total_order_value", F.lit(0)).alias("order_value")
    return learning.churn_model_holdout(orders.select("customer_unique_id", "order_purchase_timestamp", value), m.params.as_of)


def customer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return learning.customer_clusters(orders_by_person(m), m.params.as_of)


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.revenue_forecast(model(spark, source_dir).analytics_monthly_revenue)


# jobs that write tables; outputs go to a fresh folder in the shared checkpoint folder
def load_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.load_staging(spark, source_dir, scratch_path(spark, "staged"))


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    staged_root = scratch_path(spark, "staged")
    jobs.load_staging(spark, source_dir, staged_root)
    return jobs.build_warehouse(spark, staged_root, scratch_path(spark, "warehouse"))


def run_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.run_etl(spark, source_dir, scratch_path(spark, "etl"))


def bi_export(spark: SparkSession, source_dir: str) -> DataFrame:
    staged_root, warehouse_root = scratch_path(spark, "staged"), scratch_path(spark, "warehouse")
    jobs.load_staging(spark, source_dir, staged_root)
    jobs.build_warehouse(spark, staged_root, warehouse_root)
    return jobs.bi_export(spark, warehouse_root, scratch_path(spark, "exports"))


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    staged_root = scratch_path(spark, "staged")
    jobs.load_staging(spark, source_dir, staged_root)
    return jobs.dashboard_refresh(spark, staged_root, scratch_path(spark, "dashboard"))


# Export time that the first of two refreshes reaches.
INCREMENTAL_CUTOFF = dt.datetime(2023, 1, 1)


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables after a refresh up to the cutoff and one that adds the later lines."""
    root = scratch_path(spark, "incremental")
    jobs.incremental_refresh(spark, source_dir, root, INCREMENTAL_CUTOFF)
    return jobs.incremental_refresh(spark, source_dir, root)


def create_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the warehouse tables, then report each with the rows it holds after staging
    and building from ``source_dir``."""
    root = scratch_path(spark, "tables")
    created = jobs.create_warehouse_tables(spark, root, database=f"tillwise_{root.rsplit('-', 1)[-1]}")
    staged = jobs.load_staging(spark, source_dir, root)
    built = jobs.build_warehouse(spark, root, root)
    sizes = staged.select("table_name", F.col("rows_out").alias("row_count")).unionByName(built)
    return created.join(sizes, "table_name", "left")


# streams
def stream_stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-orders")
    stream_stage(spark, ORDERS, export_pattern(source_dir, "shop_orders"), f"{root}/stg_orders", f"{root}/_checkpoint")
    return latest_table(spark, ORDERS, f"{root}/stg_orders").select(*staging.ORDER_COLUMNS)


def stream_stage_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-items")
    source = export_pattern(source_dir, "shop_order_items")
    stream_stage(spark, ORDER_ITEMS, source, f"{root}/stg_order_items", f"{root}/_checkpoint")
    return latest_table(spark, ORDER_ITEMS, f"{root}/stg_order_items").select(*staging.ITEM_COLUMNS)


def stream_daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-daily")
    return streaming_daily(spark, export_pattern(source_dir, "shop_orders"), root)
