"""Outages: unbroken stretches of failed runs.

A pipeline's failed runs belong together when the same successful run comes before them. That run is looked
for within the day first and then among the last successes of earlier days, so no task has to walk
through a pipeline's whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.runs import SUCCESS

PIPELINE = ["pipeline_name", "_target"]


def failed_stretches(ledger: DataFrame) -> DataFrame:
    """Failed runs, each with the successful runs before (``_ok_before``) and after it (``_ok_after``).

    Runs of a pipeline and target are ordered by start, then log id. A NULL target is a value of its own.
    """
    run = F.struct("started_at", "log_id", "completed_at")
    runs = (ledger.where(F.col("status").isin(SUCCESS, "FAILED"))
            .select("log_id", "run_id", "pipeline_name", "target_table", "started_at", "status",
                    F.struct(F.col("target_table").isNull(), F.coalesce("target_table", F.lit(""))).alias("_target"),
                    F.to_date("started_at").alias("_day"), F.when(F.col("status") == SUCCESS, run).alias("_ok")))
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    in_day = Window.partitionBy(*PIPELINE, "_day").orderBy("started_at", "log_id")
    days = Window.partitionBy(*PIPELINE).orderBy("_day")
    by_day = (runs.groupBy(*PIPELINE, "_day").agg(F.min("_ok").alias("_first"), F.max("_ok").alias("_last"))
              .select(*PIPELINE, "_day", F.max("_last").over(days.rowsBetween(whole[0], -1)).alias("_earlier"),
                      F.min("_first").over(days.rowsBetween(1, whole[1])).alias("_later")))
    near = runs.withColumns({"_before": F.max("_ok").over(in_day.rowsBetween(whole[0], -1)),
                             "_after": F.min("_ok").over(in_day.rowsBetween(1, whole[1]))})
    return (near.where(F.col("status") == "FAILED").join(by_day, [*PIPELINE, "_day"])
            .withColumns({"_ok_before": F.coalesce("_before", "_earlier")["log_id"],
                          "_ok_after": F.coalesce("_after", "_later")}))


def outages(ledger: DataFrame, errors: DataFrame) -> DataFrame:
    """One row per outage: its first run, length, recovery (NULL while it lasts) and the errors logged.

    Errors count once each, by the run they name; those without a run belong to no outage.
    """
    # A stretch is known by the success before it; the first one of a pipeline has none.
    stretch = [*PIPELINE, "_ok_before"]
    failed = failed_stretches(ledger).withColumn("_ok_before", F.coalesce("_ok_before", F.lit(-1)))
    found = (failed.groupBy(*stretch)
             .agg(F.min(F.struct("started_at", "log_id")).alias("_from"), F.first("target_table").alias("target_table"),
                  F.count(F.lit(1)).alias("failed_runs"), F.first("_ok_after").alias("_ok_after")))
    logged = errors.where(F.col("run_id").isNotNull()).groupBy("run_id", "error_type").agg(F.count(F.lit(1)).alias("n"))
    noted = (failed.select(*stretch, "run_id").distinct().join(logged, "run_id")
             .groupBy(*stretch, "error_type").agg(F.sum("n").alias("n"))
             .groupBy(*stretch).agg(F.sum("n").alias("errors"), F.array_sort(F.collect_set("error_type")).alias("types")))
    return (found.join(noted, stretch, "left")
            .select(F.col("_from.log_id").alias("first_log_id"), "pipeline_name", "target_table",
                    F.col("_from.started_at").alias("failed_from"), "failed_runs",
                    F.col("_ok_after.completed_at").alias("recovered_at"), F.coalesce("errors", F.lit(0)).alias("errors"),
                    F.coalesce("types", F.array().cast("array<string>")).alias("error_types")))
