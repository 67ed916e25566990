"""Named jobs over the event tables.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the tables
it needs from ``folder`` and returns its result lazily.  Where a job's result
can be stated in plain SQL, a ``<job>.sql`` file beside its code holds that
statement; :func:`reference_sql` returns it so that tests can run it on
DuckDB over the same Parquet tables and compare.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("leaderboards", "visitors", "marketing", "alerts", "payments", "ingest", "text", "weblog", "operations")

#: Jobs whose final result equals another job's: stream forms of batch jobs,
#: and tables a stream keeps up to date.
SAME_RESULT_AS = {
    "hot_items_stream": "hot_items_sliding",
    "hot_items_changelog": "hot_items_hourly",
    "marketing_by_channel_stream": "marketing_by_channel",
    "marketing_total_stream": "marketing_total",
    "unique_visitors_hourly_stream": "unique_visitors_hourly",
    "unique_visitors_bitmap_stream": "unique_visitors_bitmap",
    "login_failure_alerts_stream": "login_failure_alerts",
    "consecutive_login_failures_stream": "consecutive_login_failures",
    "order_timeout_pattern_stream": "order_timeout_pattern",
    "unpaid_orders_stream": "unpaid_orders",
    "order_pay_interval_join_stream": "order_pay_interval_join",
    "order_pay_window_join_stream": "order_pay_window_join",
    "order_pay_reconcile_stream": "order_pay_reconcile",
}


def reference_sql(name: str) -> str | None:
    """The SQL statement stating job ``name``'s result, if it has one."""
    name = SAME_RESULT_AS.get(name, name)
    for package in _PACKAGES:
        candidate = resources.files(f"{__name__}.{package}").joinpath(f"{name}.sql")
        if candidate.is_file():
            return candidate.read_text()
    return None


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a reference SQL statement."""
    names = []
    for package in _PACKAGES:
        for entry in resources.files(f"{__name__}.{package}").iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[: -len(".sql")])
    names += [job for job, same in SAME_RESULT_AS.items() if same in names]
    return sorted(names)
