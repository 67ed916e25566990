"""Results that follow a stream without state: only what new rows can change is made anew.

Each micro-batch writes its rows, or a summary of them, to a table cut by day of
event time.  After the last batch, a job finds out what the new rows can have changed:
the results of the days around them (:class:`Nearby`) or of their keys
(:class:`SameKeys`).  It makes these results anew with the batch operator, and
appends only the difference from what was written before to a log: new results
count 1, results that no longer hold count -1.  So

* no row is ever too late, whatever the order of the files, the size of the
  batches or a broken clock's date, and the outcome equals the batch job's;
* a result is written once, and a run over unchanged input writes nothing;
* the work of a run follows the new rows and not the length of the history;
* a run that stops part way leaves no trace in the result, and the next one
  goes on after the last micro-batch that was finished.

Where the input keeps growing (see
:data:`eventlens.streaming.runner.FINAL_FLUSH_OPTION`), a result waits until the
newest event time has passed all that it depends on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.timeexpr import duration_us, epoch_us, floor_to
from eventlens.streaming.runner import final_flush_enabled, read_batches, run_batches

_DAY_US = duration_us("1 day")
_RUNS = "run long, through long, newest long, closed long"


def _day(us: Column) -> Column:
    return floor_to(us, _DAY_US)


@dataclass(frozen=True)
class Nearby:
    """A result at time ``at`` depends on rows up to ``before`` earlier and ``after`` later, both under a day."""

    at: str
    before: str = "0 seconds"
    after: str = "0 seconds"

    def affected(self, rows: DataFrame, fresh: DataFrame) -> tuple[DataFrame, Callable]:
        """Rows that the affected results depend on, and a filter for those results."""
        before, after = duration_us(self.before), duration_us(self.after)
        # One number for each day of event time.
        days = sorted({row.day + shift for row in fresh.select("day").distinct().collect() for shift in (-1, 0, 1)})
        times = [F.try_add(epoch_us("ts"), F.lit(shift)) for shift in (before, -after)]
        near = F.col("day").isin(days) | _day(times[0]).isin(days) | _day(times[1]).isin(days)
        reach = sorted({day + shift for day in days for shift in (-1, 0, 1)})
        return rows.where(F.col("day").isin(reach) & near), lambda results: results.where(
            _day(epoch_us(self.at)).isin(days)
        )


@dataclass(frozen=True)
class SameKeys:
    """A result depends on all rows with its ``keys``; ``at`` is the time from which it holds."""

    at: str
    keys: tuple[str, ...]
    after: str = "0 seconds"

    def affected(self, rows: DataFrame, fresh: DataFrame) -> tuple[DataFrame, Callable]:
        """Rows that the affected results depend on, and a filter for those results."""
        changed = fresh.select(*self.keys).distinct()
        return rows.join(changed, list(self.keys), "left_semi"), lambda results: results.join(
            changed, list(self.keys), "left_semi"
        ).select(*results.columns)


def kept_rows(
    stream: DataFrame, root: str, summary: Callable[[DataFrame], DataFrame] = lambda batch: batch
) -> DataFrame:
    """The rows or the ``summary`` of every micro-batch of ``stream``, with its ``batch_id`` and ``day``.

    Both have a time ``ts``; rows without one are left out.
    """
    spark, table = stream.sparkSession, f"{root}/rows"

    def keep(batch: DataFrame, batch_id: int) -> None:
        own = summary(batch.where("ts is not null")).withColumn("day", _day(epoch_us("ts")))
        own.write.mode("overwrite").partitionBy("day").parquet(f"{table}/batch_id={int(batch_id)}")

    nothing = spark.createDataFrame([], stream.schema)
    keep(nothing, -1)
    run_batches(stream, keep, f"{root}/checkpoint")
    return read_batches(spark, table, summary(nothing).withColumn("day", F.lit(0).cast("long")).schema)


def _log(spark: SparkSession, root: str, runs: Sequence[tuple], columns: T.StructType) -> DataFrame:
    """Changes that the finished ``runs`` made to the result, each with its ``change``."""
    schema = T.StructType([*columns.fields, T.StructField("change", T.LongType())])
    if not runs:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/log/run={run[0]}" for run in runs]
    return spark.read.schema(schema).option("basePath", f"{root}/log").parquet(*paths).select(*schema.names)


def _folded(log: DataFrame) -> DataFrame:
    """One row for each different result in ``log``, with the sum of its changes."""
    return log.groupBy(*[c for c in log.columns if c != "change"]).agg(F.sum("change").alias("change"))


def followed(
    rows: DataFrame,
    result: Callable[[DataFrame], DataFrame],
    root: str,
    scope: Nearby | SameKeys,
    disorder: str = "0 seconds",
    outputs: Sequence[str] = (),
) -> DataFrame:
    """``result`` of the :func:`kept_rows` of all micro-batches, kept up to date in the job's folder ``root``.

    ``scope`` says which rows a result depends on, and ``result`` must give it
    from these alone.  The log of results has a sub-folder for each value of
    ``outputs``.  Where the input keeps growing, a result waits until the newest time is
    ``disorder`` past it; times later than now don't count as the newest.
    """
    spark = rows.sparkSession
    schema = result(rows.limit(0)).schema

    spark.createDataFrame([], _RUNS).write.mode("ignore").parquet(f"{root}/runs")
    runs = sorted(map(tuple, spark.read.schema(_RUNS).parquet(f"{root}/runs").collect()))  # one row per run
    run, through, newest, closed = runs[-1] if runs else (-1, -1, None, None)
    fresh = F.col("batch_id") > through
    past = F.when(F.col("ts") <= F.current_timestamp(), epoch_us("ts"))
    reached, latest = rows.where(fresh).agg(F.max("batch_id"), F.max(past)).first()
    latest = max((time for time in (newest, latest) if time is not None), default=None)
    closing = None if final_flush_enabled(spark) or latest is None else latest - duration_us(disorder)

    if reached is not None or (runs and closing != closed):
        if runs:
            if closed is not None:  # results of earlier batches may have waited
                fresh |= F.col("day") >= closed // _DAY_US - 1
            part, affected = scope.affected(rows, rows.where(fresh))
            now = affected(result(part))
        else:
            now = result(rows)
        if closing is not None:
            now = now.where(F.try_add(epoch_us(scope.at), F.lit(duration_us(scope.after))) <= F.lit(closing))
        changes = now.withColumn("change", F.lit(1).cast("long"))
        if runs:
            before = affected(_log(spark, root, runs, schema)).withColumn("change", -F.col("change"))
            changes = _folded(changes.unionByName(before)).where("change <> 0")
        changes.write.mode("overwrite").partitionBy(*outputs).parquet(f"{root}/log/run={run + 1}")
        runs.append((run + 1, through if reached is None else reached, latest, closing))
        spark.createDataFrame(runs[-1:], _RUNS).coalesce(1).write.mode("append").parquet(f"{root}/runs")

    log = _log(spark, root, runs, schema)
    if len(runs) > 1:
        times = F.sequence(F.lit(1).cast("long"), F.col("change"))
        log = _folded(log).where("change > 0").withColumn("change", F.explode(times))
    return log.select(*schema.names)
