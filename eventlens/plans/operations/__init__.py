"""The shop's figures across all event feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.visitors import distinct_per_window
from eventlens.operators.windows import tumbling_count
from eventlens.sources.tables import read_table

#: Figures that count rows of a feed: name, table, column and value (none counts every row).
_COUNTS = (
    ("page_views", "user_behavior", "behavior", "pv"),
    ("purchases", "user_behavior", "behavior", "buy"),
    ("installs", "marketing_events", "behavior", "INSTALL"),
    ("failed_logins", "login_events", "event_type", "fail"),
    ("orders_created", "order_events", "event_type", "create"),
    ("orders_paid", "order_events", "event_type", "pay"),
    ("confirmations", "pay_events", None, None),
)
_FIGURES = (
    "page_views",
    "visitors",
    "purchases",
    "requests",
    "installs",
    "failed_logins",
    "orders_created",
    "orders_paid",
    "confirmations",
)
