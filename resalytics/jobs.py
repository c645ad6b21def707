"""Runnable jobs: each takes a session and a data folder and returns the report.

A job reads the marketplace tables of `data_dir` (see `sources.tables`) and
calls one report of `resalytics.plans` on them. Nothing is collected: the
caller decides whether to show, write or count the result. Loading and
streaming jobs also maintain tables under the session's warehouse folder and
return them as stored.
"""

from __future__ import annotations

import hashlib
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from resalytics.plans import (
    buyers,
    bypass_risk,
    catalogue,
    changed_relistings as relisting_changes,
    delivery_forecast,
    experiments,
    mart,
    page_sequences,
    price_trend,
    refunds,
    sales,
    shipping,
    trade_network,
    traffic_credit,
    variant_ranges,
    visitor_overlap,
    web,
)
from resalytics.session import ensure_checkpoint_dir, materialize, stream_checkpoint_root, table_root
from resalytics.sources import ingest
from resalytics.sources.tables import Tables, stream_source, table_path
from resalytics.streaming import exposure as exposure_stream
from resalytics.streaming import order_lines as order_line_stream
from resalytics.streaming import tickets as ticket_stream


def _data_key(data_dir: str) -> str:
    """Folder name for tables derived from `data_dir`: its name plus a digest of the full path.

    Two input folders with the same name (say two copies of one day's feed)
    then never share a maintained table or a stream checkpoint.
    """
    path = data_dir.rstrip("/")
    return f"{PurePosixPath(path).name}-{hashlib.sha1(path.encode()).hexdigest()[:10]}"


def set_aside(spark: SparkSession, failing: DataFrame, data_dir: str, table: str) -> DataFrame:
    """Write a check's failing rows to its quarantine table and return them as stored."""
    return keep(spark, failing, data_dir, table)


def keep(spark: SparkSession, rows: DataFrame, data_dir: str, table: str) -> DataFrame:
    """Write `rows` as the table `table`, replacing the last run's, and return them as stored."""
    path = output_path(spark, data_dir, table)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def output_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Where a job keeps a table it maintains for the data folder `data_dir`.

    Tables live under the session's warehouse folder, one subfolder per
    input folder, so jobs over different inputs never share a table.
    """
    return f"{table_root(spark)}/resalytics/{_data_key(data_dir)}/{table}"


def stream_checkpoint(spark: SparkSession, data_dir: str, stream: str) -> str:
    """Checkpoint folder (offsets, state, commits) of a streaming job over `data_dir`."""
    return f"{stream_checkpoint_root(spark)}/resalytics/{_data_key(data_dir)}/{stream}"


# ---- sales -----------------------------------------------------------------


def order_line_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.order_line_flags(Tables(spark, data_dir).order_lines)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_sales(Tables(spark, data_dir).order_lines)


def yoy_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.yoy_daily_sales(Tables(spark, data_dir).order_lines)


def weekly_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekly_monthly_sales(Tables(spark, data_dir).order_lines)


def cumulative_gmv_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.cumulative_gmv_by_year(Tables(spark, data_dir).order_lines)


def seller_gmv_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.seller_gmv_share(Tables(spark, data_dir).order_lines)


def seller_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.seller_monthly_rank(Tables(spark, data_dir).order_lines, reuse=materialize)


def record_day_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.record_day_comparison(Tables(spark, data_dir).order_lines)


def daily_sales_gapless(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_sales_gapless(Tables(spark, data_dir).order_lines)


def hourly_orders_gapless(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.hourly_orders_gapless(t.order_lines, t.sessions())


def order_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.order_basket_stats(Tables(spark, data_dir).order_lines)


def top_listing_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_listing_per_seller(Tables(spark, data_dir).order_lines)


def delivery_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.delivery_price_quantiles_approx(Tables(spark, data_dir).order_lines)


def delivery_price_trend_approx(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Also keeps the table `daily_delivery_prices`, from which any other number of days can be answered."""
    daily = price_trend.daily_delivery_prices(Tables(spark, data_dir).order_lines)
    return price_trend.delivery_price_trend_approx(keep(spark, daily, data_dir, "daily_delivery_prices"), days)


def time_to_first_sale_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.time_to_first_sale_curve(t.products, t.order_lines)


def gmv_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.gmv_restatement(Tables(spark, data_dir).order_lines)


def seller_ramp_up(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.seller_ramp_up(t.products, t.order_lines)


def order_line_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rows = mart.order_line_mart(t.order_lines, t.products, t.refunds, t.tickets, t.ticket_history, t.sessions())
    return mart.write_order_line_mart(spark, rows, output_path(spark, data_dir, "order_line_mart"))


# ---- shipping --------------------------------------------------------------


def _leads(t: Tables) -> DataFrame:
    return shipping.shipment_lead_times(t.tickets, t.ticket_history, t.order_lines)


def ticket_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipping.ticket_current_state(Tables(spark, data_dir).ticket_history)


def ticket_effective_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return shipping.ticket_effective_dates(t.tickets, t.ticket_history)


def shipment_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _leads(Tables(spark, data_dir))


def shipping_daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipping.shipping_daily_outcomes(_leads(Tables(spark, data_dir)))


def lead_time_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipping.lead_time_bands(_leads(Tables(spark, data_dir)))


def shipping_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    # Lead times feed the daily, weekly and monthly medians: computed once.
    return shipping.shipping_medians(materialize(_leads(Tables(spark, data_dir))))


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    # Lead times feed the daily measures and the three median grains: computed once.
    return shipping.shipping_performance(materialize(_leads(Tables(spark, data_dir))))


def shipper_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipping.shipper_monthly_performance(_leads(Tables(spark, data_dir)))


def delivery_time_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipping.delivery_time_quantiles_approx(_leads(Tables(spark, data_dir)))


def shipment_ticket_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return shipping.shipment_ticket_gaps(t.order_lines, t.tickets)


def shipment_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return shipping.shipment_backlog_daily(t.tickets, t.ticket_history, t.order_lines)


def validate_ticket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    failing = set_aside(
        spark, shipping.validate_ticket_history(t.tickets, t.ticket_history), data_dir, "ticket_history_quarantine"
    )
    clean = shipping.passing_history(t.ticket_history, failing)
    clean.write.mode("overwrite").parquet(output_path(spark, data_dir, "ticket_history_clean"))
    return failing


# ---- catalogue -------------------------------------------------------------


def product_last_update(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.product_last_update(Tables(spark, data_dir).product_history)


def relisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.relisted_products(Tables(spark, data_dir).products)


def changed_relistings(spark: SparkSession, data_dir: str) -> DataFrame:
    return relisting_changes.changed_relistings(Tables(spark, data_dir).products, reuse=materialize)


def product_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalogue.product_status_as_of(t.product_history, t.products)


def listing_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalogue.listing_lifetime(t.products, t.product_history)


def orphan_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return set_aside(spark, catalogue.orphan_history_rows(t.product_history, t.products), data_dir, "product_history_quarantine")


def seller_catalogue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.seller_catalogue_summary(Tables(spark, data_dir).products)


def listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.listing_groups(Tables(spark, data_dir).products)


def listing_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.listing_price_histogram(Tables(spark, data_dir).products)


def similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.similar_listings(Tables(spark, data_dir).products)


def listing_status_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also keeps the table `listing_statuses`, which says when each listing had which status."""
    t = Tables(spark, data_dir)
    path = output_path(spark, data_dir, "listing_statuses")
    statuses = catalogue.listing_statuses(t.product_history)
    statuses.write.mode("overwrite").parquet(path)
    return catalogue.listing_status_at_order(t.order_lines, t.products, spark.read.schema(statuses.schema).parquet(path))


def unknown_sku_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalogue.unknown_sku_lines(t.order_lines, t.tickets, t.products)


def delivery_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery_forecast.forecast(delivery_forecast.shipments(t.tickets, t.ticket_history, t.order_lines))


# ---- refunds ---------------------------------------------------------------


def refund_responsibility(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return refunds.refund_responsibility(t.refunds, t.order_lines)


def refund_bypass_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return refunds.refund_bypass_flags(t.refunds, t.order_lines, t.products, t.product_history)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return refunds.user_activity(Tables(spark, data_dir).order_lines)


def bypass_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return refunds.bypass_ratio(t.refunds, t.order_lines, t.products, t.product_history)


def bypass_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return refunds.bypass_suspects(t.refunds, t.order_lines, t.products, t.product_history, reuse=materialize)


def bypass_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bypass_risk.open_refund_risks(t.refunds, t.refund_reviews, t.order_lines, t.products, t.product_history)


def bypass_network_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return trade_network.bypass_network_risk(t.order_lines, t.refund_reviews)


def refund_rate_by_reason_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return refunds.refund_rate_by_reason_monthly(t.refunds, t.order_lines)


def validate_refund_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return set_aside(spark, refunds.validate_refund_dates(t.refunds, t.order_lines), data_dir, "refunds_quarantine")


def repeat_trade_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return refunds.repeat_trade_pairs(t.order_lines, t.refunds)


def refund_trade_components(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    t = Tables(spark, data_dir)
    return refunds.refund_trade_components(t.order_lines, t.refunds)


# ---- experiments -----------------------------------------------------------


def experiment_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.experiment_exposure(Tables(spark, data_dir).sessions())


def catalogue_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.catalogue_hits(Tables(spark, data_dir).sessions())


def product_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.product_hits(Tables(spark, data_dir).sessions())


def cart_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.cart_hits(Tables(spark, data_dir).sessions())


def first_touch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.first_touch_orders(Tables(spark, data_dir).sessions())


def experiment_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.experiment_funnel_daily(Tables(spark, data_dir).sessions(), reuse=materialize)


def experiment_catalogue_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.experiment_catalogue_reach(Tables(spark, data_dir).sessions())


def experiment_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return experiments.experiment_order_lines(t.order_lines, t.products, t.sessions())


def orders_after_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.orders_after_catalogue(Tables(spark, data_dir).sessions(), reuse=materialize)


def variant_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return experiments.variant_order_metrics(t.order_lines, t.products, t.sessions(), reuse=materialize)


def experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    # The exposed hits feed the crediting, the funnel and the catalogue-order
    # branches: the nested sessions are exploded once, not once per branch.
    return experiments.experiment_report(t.sessions(), t.order_lines, t.products, reuse=materialize)


def variant_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.variant_conversion_test(Tables(spark, data_dir).sessions(), reuse=materialize)


def variant_gmv_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return variant_ranges.variant_gmv_ranges(t.sessions(), t.order_lines, t.products)


def variant_sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.variant_sample_ratio_check(Tables(spark, data_dir).sessions())


def visitor_variant_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.visitor_variant_conflicts(Tables(spark, data_dir).sessions())


# ---- buyers and sellers ----------------------------------------------------


def buyer_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.buyer_tenure(Tables(spark, data_dir).order_lines)


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.repeat_buyers(Tables(spark, data_dir).order_lines)


def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.buyer_rfm(Tables(spark, data_dir).order_lines)


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.buyer_cohort_retention(Tables(spark, data_dir).order_lines)


def seller_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return buyers.seller_monthly_scorecard(t.order_lines, t.refunds, _leads(t))


# ---- web analytics ---------------------------------------------------------


def page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.page_transition_counts(Tables(spark, data_dir).sessions())


def session_step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.session_step_funnel(Tables(spark, data_dir).sessions())


def daily_unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.daily_unique_visitors_approx(Tables(spark, data_dir).sessions())


def visitor_overlap_approx(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Also keeps the table `daily_visitors`, from which any other number of days can be answered."""
    daily = visitor_overlap.daily_visitors(Tables(spark, data_dir).sessions())
    return visitor_overlap.visitor_overlap_approx(keep(spark, daily, data_dir, "daily_visitors"), days)


def purchase_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_sequences.purchase_page_sequences(Tables(spark, data_dir).sessions(), reuse=materialize)


def channel_removal_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return traffic_credit.channel_removal_credit(t.sessions(), t.session_sources, t.order_lines, reuse=materialize)


def landing_page_bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.landing_page_bounce_rate(Tables(spark, data_dir).sessions())


def channel_sales_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return web.channel_sales_attribution(t.sessions(), t.session_sources, t.order_lines)


def unattributed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return web.unattributed_orders(t.order_lines, t.sessions())


# ---- loading ---------------------------------------------------------------


def ingest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return ingest.ingest_order_lines(
        spark,
        table_path(data_dir, "order_lines"),
        output_path(spark, data_dir, "ingested_order_lines"),
        output_path(spark, data_dir, "ingested_order_lines_quarantine"),
    )


def upsert_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.upsert_order_lines(Tables(spark, data_dir).order_lines, output_path(spark, data_dir, "hourly_order_lines"))


def ingest_session_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_session_shards(spark, data_dir, output_path(spark, data_dir, "session_hits"))


def validate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.validate_sessions(
        spark,
        data_dir,
        output_path(spark, data_dir, "sessions_quarantine"),
        output_path(spark, data_dir, "sessions_clean"),
    )


# ---- streaming -------------------------------------------------------------
# Each streaming job reads its table's files in `data_dir` as a stream, runs
# until every file present has been processed (a restart resumes from the
# checkpoint), and returns the table the stream maintains.


def _stream_order_lines(spark: SparkSession, data_dir: str, log: str) -> str:
    """Bring the log named `log` up to date with the order lines of `data_dir`; return its path."""
    path = output_path(spark, data_dir, log)
    order_line_stream.start_order_lines(
        order_line_stream.read_order_line_stream(spark, *stream_source(spark, data_dir, "order_lines")),
        path,
        f"{path}_quarantine",
        stream_checkpoint(spark, data_dir, log),
    ).awaitTermination()
    return path


def stream_current_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_line_stream.read_streamed_order_lines(spark, _stream_order_lines(spark, data_dir, "order_line_versions"))


def stream_daily_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _stream_order_lines(spark, data_dir, "daily_gmv_versions")
    return order_line_stream.refresh_daily_gmv(spark, log, output_path(spark, data_dir, "streamed_daily_gmv"))


def stream_ticket_effective_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    log = output_path(spark, data_dir, "ticket_changes")
    ticket_stream.start_ticket_changes(
        ticket_stream.read_ticket_history_stream(spark, *stream_source(spark, data_dir, "ticket_history")),
        log,
        stream_checkpoint(spark, data_dir, "ticket_changes"),
    ).awaitTermination()
    return ticket_stream.refresh_ticket_effective_dates(
        spark, Tables(spark, data_dir).tickets, log, output_path(spark, data_dir, "streamed_ticket_effective_dates")
    )


def stream_intraday_exposure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = exposure_stream.ExposureTables(output_path(spark, data_dir, "streamed_exposure_facts"))
    exposure_stream.start_exposure_facts(
        exposure_stream.read_session_stream(spark, *stream_source(spark, data_dir, "sessions")),
        tables,
        stream_checkpoint(spark, data_dir, "exposure_facts"),
    ).awaitTermination()
    return exposure_stream.refresh_exposure_counts(spark, tables)
