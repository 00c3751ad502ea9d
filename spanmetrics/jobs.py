"""Report jobs: each takes a Spark session and a folder of raw Parquet tables.

Every job reads the raw extracts of ``data_dir`` (``<name>.parquet``) and cleans them through
``Tables``, or reads the clean layer that ``cleaning_report`` stored there. It returns the
report as a DataFrame; no rows are collected to the driver. Jobs that also write (clean
tables, the feature panel, models, exports) take an optional output folder.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spanmetrics.plans import accounts as ac
from spanmetrics.plans import cleaning as cl
from spanmetrics.plans import cohorts as co
from spanmetrics.plans import experiment as ex
from spanmetrics.plans import fits, layer
from spanmetrics.plans import measures as ms
from spanmetrics.plans import models as ml
from spanmetrics.plans import orders as od
from spanmetrics.plans import panel as pn
from spanmetrics.plans import quality as ql
from spanmetrics.plans import recurring as rc
from spanmetrics.plans import restatements as rs
from spanmetrics.plans import star
from spanmetrics.plans import statistics as st
from spanmetrics.plans.tables import Tables
from spanmetrics.session import materialise, shared_run_folder
from spanmetrics.sources import sinks
from spanmetrics.sources.raw import read_order_files


# ------------------------------------------------------------------ order exploration


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.monthly_volume(Tables(spark, data_dir).completed_orders)


def order_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.order_quality(Tables(spark, data_dir).orders)


def order_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.order_value_bands(Tables(spark, data_dir).completed_orders)


def market_and_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return od.market_and_channel(t.completed_orders, t.restaurants)


def top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return od.top_accounts(t.completed_orders, t.restaurants)


def weekday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.weekday_effect(Tables(spark, data_dir).completed_orders)


def weekday_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return od.weekday_by_market(t.completed_orders, t.restaurants)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.monthly_growth(Tables(spark, data_dir).completed_orders)


def first_order_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return od.first_order_by_market(t.completed_orders, t.restaurants)


def market_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return od.market_ranking(t.completed_orders, t.restaurants)


def rank_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return od.rank_variants(t.completed_orders, t.restaurants)


def account_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return od.account_trend(t.completed_orders, t.restaurants)


def pareto_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.pareto_concentration(Tables(spark, data_dir).completed_orders)


def top_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.top_share(Tables(spark, data_dir).completed_orders)


def gmv_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return od.gmv_ytd(t.completed_orders, t.period)


def gmv_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return od.gmv_prior_year(t.completed_orders, t.period)


def gmv_rolling_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return od.gmv_rolling_3m(t.completed_orders, t.period)


def gmv_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.gmv_restatements(Tables(spark, data_dir).raw("order_raw"))


def gmv_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return od.gmv_drivers(t.completed_orders, t.restaurants)


def account_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rs.account_invoices(t.raw("order_raw"), t.spell_months, t.plans, t.period)


# ------------------------------------------------------------------ recurring revenue


def spell_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).spell_months.select(
        "subscription_id", "restaurant_id", "month", "plan_id", "mrr_eur"
    )


def account_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).panel


def monthly_mrr_and_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rc.monthly_mrr_and_customers(t.spell_months, t.completed_orders)


def mrr_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.mrr_movement(Tables(spark, data_dir).panel)


def churn_and_nrr(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.churn_and_nrr(Tables(spark, data_dir).panel)


def mrr_movement_4way(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.mrr_movement_4way(Tables(spark, data_dir).panel)


def churn_by_month_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.churn_by_month_check(Tables(spark, data_dir).panel)


def reconcile_mrr_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Tables(spark, data_dir).panel
    return rc.reconcile_mrr_bridges(
        rc.mrr_movement(p), rc.mrr_movement_4way(p), rc.churn_and_nrr(p), rc.churn_by_month_check(p)
    )


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rc.total_revenue(t.spell_months, t.plans, t.completed_orders)


def metrics_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rc.metrics_by_plan(t.spell_months, t.plans, t.completed_orders, t.spells, t.period)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rc.executive_summary(t.spells, t.spell_months, t.completed_orders, t.period)


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    monthly = rc.monthly_mrr_and_customers(t.spell_months, t.completed_orders)
    churn = rc.churn_and_nrr(t.panel)
    by_age = co.mean_retention_by_age(co.long_term_retention(t.restaurants, t.spell_months, t.period))
    return rc.key_metrics(t.restaurants, t.orders, monthly, churn, by_age, t.period)


# ------------------------------------------------------------------ cohorts


def long_term_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return co.long_term_retention(t.restaurants, t.spell_months, t.period)


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.retention_matrix(long_term_retention(spark, data_dir))


def retention_full_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.retention_full_matrix(long_term_retention(spark, data_dir))


def mean_retention_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.mean_retention_by_age(long_term_retention(spark, data_dir))


def survival_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return co.survival_by_market(t.restaurants, t.spells, t.period)


def retention_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return co.retention_measure(t.restaurants, t.spell_months, t.period)


# ------------------------------------------------------------------ clean layer and quality


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    """``output_dir``, or without one a new folder under the shared checkpoint folder."""
    return output_dir or shared_run_folder(spark, "tables")


def clean_orders(spark: SparkSession, data_dir: str, output_dir: str | None = None, order_files: str | None = None) -> DataFrame:
    """Store clean orders by month, with unreadable ones beside them, and return them as stored.

    With ``order_files``, a folder of monthly CSV files as exported, those are read instead of
    the raw extract.
    """
    root = f"{_folder(spark, output_dir)}/orders"
    flagged = cl.flag_orders(read_order_files(spark, order_files)) if order_files else Tables(spark, data_dir).flagged_orders
    return sinks.store_flagged(flagged, root, ("order_month",))


def clean_restaurants(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store clean accounts, and ``unmapped_markets``: raw market texts that no mapping covers."""
    t, root = Tables(spark, data_dir), _folder(spark, output_dir)
    sinks.store_table(cl.unmapped_market_values(t.raw("restaurant_raw")), f"{root}/unmapped_markets")
    return sinks.store_flagged(t.flagged_restaurants, f"{root}/restaurants")


def clean_subscriptions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return sinks.store_flagged(Tables(spark, data_dir).flagged_subscriptions, f"{_folder(spark, output_dir)}/subscriptions")


def clean_tickets(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return sinks.store_flagged(Tables(spark, data_dir).flagged_tickets, f"{_folder(spark, output_dir)}/tickets")


def clean_campaigns_and_assignments(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    t, root = Tables(spark, data_dir), _folder(spark, output_dir)
    sinks.store_table(t.campaigns, f"{root}/campaigns")
    sinks.store_table(t.plans, f"{root}/plans")
    return sinks.store_flagged(t.flagged_assignments, f"{root}/assignments")


def cleaning_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the whole clean layer and report what happened to the raw rows on the way.

    Every report takes the layer's folder as its ``data_dir``.
    """
    return layer.build_clean_layer(spark, data_dir, _folder(spark, output_dir))


def quality_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ql.quality_rule_violations(t.raw("restaurant_raw"), t.raw("subscription_raw"), t.raw("order_raw"))


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    names = ("restaurant_raw", "order_raw", "subscription_raw", "assignment_raw", "plan_raw", "campaign_raw")
    return ql.unmapped_values({name: t.raw(name) for name in names})


def star_schema(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and publish the reporting schema, and check the keys between its tables.

    The tables go under ``output_dir`` (default: a new folder under the shared checkpoint
    folder); ``star.read_star`` reads them from there.
    """
    t = Tables(spark, data_dir)
    tables = {
        "dim_restaurant": t.restaurants,
        "dim_plan": t.plans,
        "dim_campaign": t.campaigns,
        "dim_date": ql.calendar(spark, t.period),
        "fact_order": t.orders,
        "fact_subscription": t.spells,
        "fact_support_ticket": t.tickets,
        "fact_campaign_assignment": t.assignments,
    }
    return star.check_relationships(star.publish_star(spark, tables, output_dir or shared_run_folder(spark, "star_schema")))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ql.table_profile(
        {
            "restaurants": t.restaurants,
            "subscriptions": t.spells,
            "orders": t.orders,
            "tickets": t.tickets,
            "assignments": t.assignments,
            "plans": t.plans,
            "campaigns": t.campaigns,
            "calendar": ql.calendar(spark, t.period),
        },
        {} if "orders" in t.stored else {"orders": cl.order_null_cells(t.raw("order_raw"))},
    )


def late_and_resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.late_and_resent_orders(Tables(spark, data_dir).raw("order_raw"))


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ql.orphan_orders(t.orders, t.restaurants)


def orphan_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ql.orphan_spells(t.spells, t.plans, t.restaurants)


def orders_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ql.orders_before_signup(t.orders, t.tickets, t.restaurants)


def multiple_open_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.multiple_open_spells(Tables(spark, data_dir).spells)


def overlapping_spell_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.overlapping_spell_months(Tables(spark, data_dir).spell_months)


# ------------------------------------------------------------------ account views


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ac.customer_profile(t.spells, t.restaurants, t.plans, t.completed_orders)


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ac.inactive_customers(t.spells, t.restaurants, t.plans, t.completed_orders, t.period)


def churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.churn_reasons(Tables(spark, data_dir).spells)


def support_and_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ac.support_and_churn(t.restaurants, t.spells, t.tickets)


def campaign_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ac.campaign_coverage(t.campaigns, t.assignments)


def churn_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ac.churn_by_plan(t.spells, t.plans)


# ------------------------------------------------------------------ feature panel


def feature_panel(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return sinks.store_keyed(t.features, f"{_folder(spark, output_dir)}/feature_panel", ["restaurant_id"], ["restaurant_id", "month"])


def _features(t: Tables) -> DataFrame:
    return t.features


def days_since_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pn.days_since_last_order(_features(t), t.completed_orders)


def monthly_metrics_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.monthly_metrics_active(_features(Tables(spark, data_dir)))


# ------------------------------------------------------------------ experiment


def _experiment(t: Tables) -> DataFrame:
    return t.experiment


def stratified_assignment(spark: SparkSession, data_dir: str, salt: str = "spanmetrics") -> DataFrame:
    return ex.stratified_assignment(Tables(spark, data_dir).restaurants, salt)


def group_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ex.group_balance(t.assignments, t.campaigns, t.restaurants)


def experiment_dataset(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return sinks.store_table(_experiment(Tables(spark, data_dir)), f"{_folder(spark, output_dir)}/experiment")


def primary_result(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.primary_result(_experiment(Tables(spark, data_dir)))


def difference_and_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.difference_and_uplift(ex.primary_result(_experiment(Tables(spark, data_dir))))


def day_90_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.day_90_retention(_experiment(Tables(spark, data_dir)))


def targeting_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ex.targeting_rules(t.restaurants, t.spells, t.campaigns)


def campaign_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return st.campaign_effect(ex.targeting_rules(t.restaurants, t.spells, t.campaigns), t.assignments, t.spells, t.campaigns)


def experiment_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.experiment_measures(_experiment(Tables(spark, data_dir)))


def srm_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.srm_check(_experiment(Tables(spark, data_dir)))


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.covariate_balance(_experiment(Tables(spark, data_dir)))


def welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.welch_test(_experiment(Tables(spark, data_dir)))


def uplift_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return st.uplift_over_time(_experiment(t), t.completed_orders, t.period)


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.mann_whitney(_experiment(Tables(spark, data_dir)))


def arm_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.arm_medians(_experiment(Tables(spark, data_dir)))


def arm_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.arm_medians_approx(_experiment(Tables(spark, data_dir)))


def proportion_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.proportion_ztest(_experiment(Tables(spark, data_dir)))


def ols_unadjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.ols_unadjusted(_experiment(Tables(spark, data_dir)))


def ols_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.ols_adjusted(_experiment(Tables(spark, data_dir)))


def guardrail_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.guardrail_tickets(st.welch_test(_experiment(Tables(spark, data_dir))))


def power_mde(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.power_mde(st.welch_test(_experiment(Tables(spark, data_dir))))


def ecdf_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.ecdf_by_arm(_experiment(Tables(spark, data_dir)))


def arm_means_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.arm_means_ci(_experiment(Tables(spark, data_dir)))


def experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    exp = _experiment(Tables(spark, data_dir))
    return st.experiment_report(st.welch_test(exp), st.proportion_ztest(exp))


# ------------------------------------------------------------------ BI measures


def order_measures_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ms.order_measures_cube(t.orders, t.restaurants)


def subscription_measures_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ms.subscription_measures_cube(t.spell_months, t.restaurants, t.plans)


def mrr_time_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ms.mrr_time_intelligence(t.spell_months, t.restaurants, t.period)


def churn_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ms.churn_measures(t.spells, t.spell_months, t.restaurants, t.period)


def nrr_sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ms.nrr_sliced(t.panel, t.restaurants)


def mrr_bridge_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.mrr_bridge_sums(rc.mrr_movement(Tables(spark, data_dir).panel))


def active_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ms.active_accounts_approx(t.completed_orders, t.restaurants)


def order_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ms.order_value_quantiles_approx(t.completed_orders, t.restaurants)


# ------------------------------------------------------------------ models


def _regression_rows(t: Tables) -> DataFrame:
    return ml.regression_rows(_features(t), t.restaurants)


def _churn_rows(t: Tables) -> DataFrame:
    return ml.churn_rows(_features(t), t.restaurants)


def regression_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.regression_dataset(_regression_rows(Tables(spark, data_dir)))


def naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.naive_baseline(_regression_rows(Tables(spark, data_dir)))


def gmv_forecast(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return ml.gmv_forecast(_regression_rows(Tables(spark, data_dir)), _folder(spark, output_dir))


def gmv_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _regression_rows(Tables(spark, data_dir))
    return ml.forecast_report(rows, ml.gmv_forecast(rows))


def gmv_outlook(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit the forecast on all months with a known outcome, save it, and apply the saved model to the last month.

    The model goes to ``output_dir`` (default: a new folder under the shared checkpoint folder).
    """
    t = Tables(spark, data_dir)
    features = materialise(_features(t))
    path = f"{_folder(spark, output_dir)}/gmv_outlook_model"
    fits.fit_linear(ml.regression_rows(features, t.restaurants), ml.LINEAR_NUMBERS, ml.LINEAR_CATEGORIES).save(spark, path)
    return ml.gmv_outlook(fits.load_model(spark, path), features, t.restaurants, t.period)


def time_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.time_cv(_regression_rows(Tables(spark, data_dir)))


def churn_model(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return ml.churn_model(_churn_rows(Tables(spark, data_dir)), _folder(spark, output_dir))


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.churn_backtest(_churn_rows(Tables(spark, data_dir)))


def churn_cv_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.churn_cv_auc(_churn_rows(Tables(spark, data_dir)))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.ranking_metrics(ml.churn_model(_churn_rows(Tables(spark, data_dir))))


def churn_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.churn_coefficients(_churn_rows(Tables(spark, data_dir)))


def tree_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.tree_churn(_churn_rows(Tables(spark, data_dir)))


def _segment_features(t: Tables) -> DataFrame:
    t.order_activity = materialise(t.order_activity)  # the orders are cleaned once for both inputs
    return ml.segment_features(_features(t), t.order_activity)


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segment_features(Tables(spark, data_dir))


def kmeans_segments(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return ml.kmeans_segments(segment_features(spark, data_dir), output_dir=_folder(spark, output_dir))


def segment_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.silhouette_by_k(segment_features(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    segments = materialise(_segment_features(t))
    return ml.segment_profile(segments, ml.kmeans_segments(segments), _features(t))


def at_risk_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    features = _features(t)
    return ml.at_risk_accounts(features, t.restaurants, t.completed_orders, ml.churn_rows(features, t.restaurants), t.period)


# ------------------------------------------------------------------ exports


def named_results() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every report of this module: all jobs that need nothing but a session and a data folder."""
    jobs = {name: job for name, job in globals().items() if inspect.isfunction(job) and job.__module__ == __name__}
    return {name: job for name, job in jobs.items() if name[0] != "_" and list(inspect.signature(job).parameters) == ["spark", "data_dir"]}


def export_results(spark: SparkSession, data_dir: str, output_dir: str | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Write all ``named_results``, or those in ``names``, to CSV and JSON in a new folder ``output_dir``.

    Without ``output_dir`` it is made under the session's shared checkpoint folder, so every
    executor writes to storage the whole cluster sees. The raw rows are cleaned once for all, and
    tables behind many reports are derived once.
    """
    output_dir = output_dir or shared_run_folder(spark, "exports")
    clean_dir = f"{output_dir}/clean"
    layer.build_clean_layer(spark, data_dir, clean_dir)
    layer.add_shared_tables(spark, clean_dir)
    reports = {name: partial(job, spark, clean_dir) for name, job in named_results().items() if names is None or name in names}
    return sinks.export_results(reports, output_dir)


# ------------------------------------------------------------------ incremental ingestion


def order_file_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the order extract into a stored clean table one source file at a time.

    Files are merged in load order into ``table_dir`` (default: a new folder
    under the shared checkpoint folder), each rewriting only the months it touches; the result
    is the stored clean table after the last merge, without channel and fulfilment type.
    """
    from spanmetrics import streaming

    table_dir = table_dir or shared_run_folder(spark, "order_table")
    raw = Tables(spark, data_dir).raw("order_raw")
    for source_file in streaming.files_in_load_order(raw):
        streaming.merge_order_file(spark, table_dir, raw, source_file)
    return streaming.current_clean_orders(spark, table_dir).drop("order_channel", "fulfilment_type")


def ingest_landed_orders(spark: SparkSession, landing_dir: str, work_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Consume every order file in ``landing_dir`` through the stream, then stop; the clean orders.

    ``work_dir`` holds the stored table and the stream's checkpoint; running again with the
    same ``work_dir`` resumes from there and picks up only files that landed since.
    """
    from spanmetrics import streaming

    work_dir = work_dir or shared_run_folder(spark, "order_stream")
    streaming.start_order_ingest(spark, landing_dir, f"{work_dir}/orders", f"{work_dir}/checkpoint", files_per_batch).awaitTermination()
    return streaming.current_clean_orders(spark, f"{work_dir}/orders")


def landed_monthly_volume(spark: SparkSession, landing_dir: str, work_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Bring the monthly volume up to date with every order file in ``landing_dir``, then stop.

    ``work_dir`` holds the result, its totals and the stream's checkpoint, as in
    ``ingest_landed_orders``.
    """
    from spanmetrics import streaming

    work_dir = work_dir or shared_run_folder(spark, "volume_stream")
    streaming.start_monthly_volume(spark, landing_dir, f"{work_dir}/volume", f"{work_dir}/checkpoint", files_per_batch).awaitTermination()
    return streaming.current_monthly_volume(spark, f"{work_dir}/volume")
