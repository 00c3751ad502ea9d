"""The clean tables of one data folder, built lazily from its raw extracts.

``Tables(spark, data_dir)`` is what every report job starts from; ``data_dir`` holds the raw
extracts, or a clean layer that was stored from them (``layer``). Each
property is a lazy DataFrame; nothing runs until a report acts on it, and a
report that touches only orders never scans spells. Within one report the
same property returns the same DataFrame object, so Spark reuses its
exchanges instead of cleaning twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmetrics.config import DEFAULT_PERIOD, Period
from spanmetrics.operators import spells as sp
from spanmetrics.plans import cleaning as cl
from spanmetrics.plans import experiment as ex
from spanmetrics.plans import panel as pn
from spanmetrics.sources import sinks
from spanmetrics.sources.raw import read_raw
from spanmetrics.sources.versions import published_parts


class Tables:
    def __init__(self, spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD):
        self.spark = spark
        self.stored = (published_parts(spark, data_dir) or (0, {}))[1]
        self.raw_dir = self.stored.get("raw", data_dir)
        self.period = period

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, name)

    def flagged(self) -> dict[str, cl.Flagged]:
        """All cleaned tables by the names under which a clean layer holds them."""
        return {
            "restaurants": self.flagged_restaurants,
            "subscriptions": self.flagged_subscriptions,
            "orders": self.flagged_orders,
            "tickets": self.flagged_tickets,
            "assignments": self.flagged_assignments,
        }

    def _clean(self, name: str) -> DataFrame:
        flagged = self.flagged()[name]
        return sinks.read_clean(flagged, self.stored[name]) if name in self.stored else flagged.clean

    # flagged (all raw rows, ranked and checked)
    @cached_property
    def flagged_orders(self) -> cl.Flagged:
        return cl.flag_orders(self.raw("order_raw"))

    @cached_property
    def flagged_restaurants(self) -> cl.Flagged:
        return cl.flag_restaurants(self.raw("restaurant_raw"))

    @cached_property
    def flagged_subscriptions(self) -> cl.Flagged:
        return cl.flag_subscriptions(self.raw("subscription_raw"), self.period)

    @cached_property
    def flagged_tickets(self) -> cl.Flagged:
        return cl.flag_tickets(self.raw("ticket_raw"))

    @cached_property
    def flagged_assignments(self) -> cl.Flagged:
        return cl.flag_assignments(self.raw("assignment_raw"))

    # clean tables
    @cached_property
    def orders(self) -> DataFrame:
        return self._clean("orders")

    @cached_property
    def completed_orders(self) -> DataFrame:
        return self.orders.where(F.col("is_completed") == 1)

    @cached_property
    def restaurants(self) -> DataFrame:
        return self._clean("restaurants")

    @cached_property
    def spells(self) -> DataFrame:
        return self._clean("subscriptions")

    @cached_property
    def tickets(self) -> DataFrame:
        return self._clean("tickets")

    @cached_property
    def assignments(self) -> DataFrame:
        return self._clean("assignments")

    @cached_property
    def plans(self) -> DataFrame:
        return cl.clean_plans(self.raw("plan_raw"))

    @cached_property
    def campaigns(self) -> DataFrame:
        return cl.clean_campaigns(self.raw("campaign_raw"))

    # derived
    @cached_property
    def spell_months(self) -> DataFrame:
        return sp.spell_months(self.spells, self.period, extra_columns=("start_date", "discount_pct"))

    @cached_property
    def panel(self) -> DataFrame:
        return sp.account_month_panel(self.spells, self.restaurants, self.period)

    # derived from all orders, and behind many reports
    def _shared(self, name: str, table: DataFrame) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.stored[name]) if name in self.stored else table

    @cached_property
    def order_activity(self) -> DataFrame:
        return self._shared("order_activity", pn.order_activity(self.orders))

    @cached_property
    def features(self) -> DataFrame:
        return self._shared("features", pn.feature_panel(self.panel, self.restaurants, self.order_activity, self.tickets))

    @cached_property
    def experiment(self) -> DataFrame:
        dataset = ex.experiment_dataset(
            self.assignments, self.campaigns, self.restaurants, self.completed_orders, self.tickets, self.spells, self.period
        )
        return self._shared("experiment", dataset)
