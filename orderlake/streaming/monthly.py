"""Monthly sales kept up to date while order changes stream in.

The newest version of every order is kept beside the figures. A change first takes back what the order's
older version contributed, then adds what the new one does, so figures stay right when an order leaves
the booked statuses, changes its amount or moves to another month. Versions are compared by their own
times, never by arrival: there is no watermark, and no row is too late to count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import sortable_text
from orderlake.operators.cleanse import clean_order_rows
from orderlake.operators.kpis import BOOKED
from orderlake.plans.common import JobContext, materialized
from orderlake.plans.parts import ChangeParts
from orderlake.sources.feeds import ORDERS, table_path
from orderlake.streaming.feeds import read_feed_stream, run_available, stream_checkpoint

GOLD, CUSTOMER_MONTHS, ORDER_VERSIONS = "gold", "customer_months", "order_versions"
MONTH = ["order_year", "order_month"]
SUMS = ["orders", "amounts", "cents"]
SUMS_SCHEMA = "order_year int, order_month int, customer_id bigint, orders bigint, amounts bigint, cents bigint"


def order_versions(rows: DataFrame) -> DataFrame:
    """Order rows as versions: a text that is greatest for the newest one, and what the row contributes."""
    ranking = [*ORDERS.version_order, *[c for c in rows.columns if c not in (ORDERS.key, *ORDERS.version_order)]]
    cleaned = clean_order_rows(rows.withColumn("version", sortable_text(rows, ranking)))
    return cleaned.select("order_id", "version", F.col("status").isin(*BOOKED).alias("booked"), *MONTH, "customer_id",
                          (F.col("total_amount") * 100).cast("bigint").alias("cents"))


def newest(versions: DataFrame) -> DataFrame:
    """``order_id`` and its newest version as a struct, reduced to one per order before the shuffle."""
    values = [c for c in versions.columns if c != "order_id"]
    return versions.groupBy("order_id").agg(F.max(F.struct("version", *[c for c in values if c != "version"])).alias("new"))


def _contribution(version: str, sign: int) -> Column:
    """What an order adds to the sums of its month and customer, or takes from them; NULL if nothing."""
    value = F.col(version)
    return F.when(value["booked"], F.struct(
        *[value[c].alias(c) for c in (*MONTH, "customer_id")], F.lit(sign).cast("bigint").alias("orders"),
        F.when(value["cents"].isNull(), 0).otherwise(sign).cast("bigint").alias("amounts"),
        (sign * F.coalesce(value["cents"], F.lit(0))).cast("bigint").alias("cents")))


class MonthlySales:
    """Stored sums per month and customer, and the order versions behind them: two tables, each with a
    part for every micro-batch since.

    Sums must not be added twice, so their table itself names the last part that it covers.
    """

    def __init__(self, ctx: JobContext):
        self.ctx = ctx
        self.parts = ChangeParts(ctx, GOLD, CUSTOMER_MONTHS)
        self.versions = ChangeParts(ctx, GOLD, ORDER_VERSIONS)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store what a micro-batch changes. Its order versions are stored last: until they are, a
        repeated batch finds the same older versions and gives the same changes."""
        if self.versions.has(batch_id):
            return
        found = newest(batch)
        known = self.versions.unmerged()
        if known is None:
            changed = found.withColumn("old", F.lit(None).cast(found.schema["new"].dataType))
        else:
            # The batch is small next to the known orders and can be broadcast to them.
            found = materialized(found)
            old = newest(known.join(found.select("order_id"), "order_id", "left_semi")).withColumnRenamed("new", "old")
            changed = found.join(old, "order_id", "left").where("old is null or new.version > old.version")
        changed = materialized(changed)
        changes = F.filter(F.array(_contribution("old", -1), _contribution("new", 1)), lambda c: c.isNotNull())
        sums = (changed.select(F.inline(changes)).groupBy(*MONTH, "customer_id")
                .agg(*[F.sum(c).alias(c) for c in SUMS]))
        self.parts.add(batch_id, sums, "order_month")
        self.versions.add(batch_id, changed.select("order_id", "new.*"), "order_id")

    def _state(self) -> tuple[DataFrame, list[str]]:
        """The current sums, and the parts that the table doesn't cover yet."""
        stored = self.ctx.lake.read_snapshot(GOLD, CUSTOMER_MONTHS)
        last = stored.agg(F.max("covers")).first()[0] if stored is not None else None
        pending = [name for name in self.parts.committed() if last is None or name > last]
        rows = self.ctx.spark.createDataFrame([], SUMS_SCHEMA)
        if last is not None:
            rows = rows.unionByName(stored.drop("covers"))
        if pending:
            rows = rows.unionByName(self.parts.rows(pending))
        return rows.groupBy(*MONTH, "customer_id").agg(*[F.sum(c).alias(c) for c in SUMS]), pending

    def fold(self) -> None:
        """Write both tables anew, so that later readers need no parts."""
        self.versions.fold(self.versions.read(["order_id"], ["version"]), self.versions.pending())
        state, pending = self._state()
        if pending:
            self.ctx.lake.write_snapshot(state.withColumn("covers", F.lit(pending[-1])), GOLD, CUSTOMER_MONTHS)

    def figures(self) -> DataFrame:
        """Orders, revenue, customers and mean order value of every month with booked orders."""
        revenue = (F.sum("cents").cast("decimal(38,0)") / 100).cast("decimal(22,2)")
        return (self._state()[0].where("orders > 0").groupBy(*MONTH)
                .agg(F.sum("orders").alias("total_orders"), F.when(F.sum("amounts") > 0, revenue).alias("total_revenue"),
                     F.count(F.lit(1)).alias("unique_customers"), F.sum("amounts").alias("amounts"))
                .select(*MONTH, "total_orders", "total_revenue", "unique_customers",
                        F.try_divide("total_revenue", "amounts").cast("double").alias("avg_order_value")))


def stream_monthly_sales(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the landed order rows that are new, update the monthly figures and return them.

    Every micro-batch stores its changes under its number, so a restart neither loses nor repeats any.
    """
    ctx = JobContext.create(spark, source_dir, lake_root)
    sales = MonthlySales(ctx)
    stream = read_feed_stream(spark, table_path(source_dir, ORDERS.name), max_files_per_trigger)
    run_available(order_versions(stream).writeStream.foreachBatch(sales.add)
                  .option("checkpointLocation", stream_checkpoint(ctx, "monthly_sales")))
    sales.fold()
    return sales.figures()
