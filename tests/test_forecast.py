"""The weekly forecast against orders that came, and on rows made up for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

from orderlake.operators.forecast import store_forecast, weekly_counts
from orderlake.plans.sales import store_order_forecast

CUTOFF = datetime(2025, 10, 1)


def test_better_than_the_recent_mean(spark, data_root):
    source = f"{data_root}/sf0.1"
    rows = store_order_forecast(spark, source).collect()
    past = (spark.read.parquet(f"{source}/order_headers.parquet").select("order_id", "store_id", "order_date").distinct()
            .where((F.col("order_date") < F.lit(CUTOFF)) & (F.col("order_date") >= F.lit(datetime(2025, 7, 2)))))
    mean = {r.store_id: r["count"] / 13 for r in past.groupBy("store_id").count().collect()}
    error = sum(abs(r.forecast - r.orders) for r in rows)
    plain = sum(abs(mean.get(r.store_id, 0) - r.orders) for r in rows)
    print("error", error, "of the plain mean", plain)
    assert len(rows) % 13 == 0 and error < plain


def test_later_orders_and_few_orders(spark):
    schema = "store_id long, order_date timestamp_ntz"
    rows = [(1, datetime(2025, 9, 24)), (1, datetime(2025, 9, 30, 23)), (2, datetime(2023, 1, 1))]
    later = [(1, datetime(2025, 10, 1)), (1, datetime(2025, 10, 8)), (3, datetime(2025, 11, 1))]
    run = lambda data: {(r.store_id, r.week_start.isoformat()): (r.orders, r.forecast) for r in store_forecast(
        weekly_counts(spark.createDataFrame(data, schema), CUTOFF), CUTOFF, 2).collect()}
    found, past = run(rows + later), run(rows)
    assert {k: v[0] for k, v in found.items()} == {(1, "2025-10-01"): 1, (1, "2025-10-08"): 1, (2, "2025-10-01"): 0,
                                                   (2, "2025-10-08"): 0}
    assert {k: v[1] for k, v in found.items()} == {k: v[1] for k, v in past.items()}
    assert all(f >= 0 for _, f in found.values()) and run([]) == {}
