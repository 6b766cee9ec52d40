"""How likely customers are to order again soon, learned from all customers' order history."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.session import work_dir

# Spans of days before a reference date in which a customer's ordering days are counted.
RECENT_DAYS = (30, 90, 180, 365)
COUNTS = ["since_last", "since_first", "days", *[f"days_{span}" for span in RECENT_DAYS]]


def order_behaviour(orders: DataFrame, cut_off: date, months: int = 3, earlier: int = 3) -> DataFrame:
    """Customers as they stood on the cut-off and on ``earlier`` dates before it, each ``months`` apart.

    One row per date ``at`` and customer who had ordered before it: days since the first
    and the last order, days with an order in several spans, and ``reordered``: whether
    an order follows within ``months`` of ``at``. Only order dates are used. What was paid is
    left out, since payments of an old order may land after the date. Repeated rows change
    nothing, as each customer's day counts once.
    """
    dates = F.array(*[F.add_months(F.lit(cut_off), -months * n) for n in range(earlier + 1)])
    days = orders.select("customer_id", "order_date").distinct().withColumn("at", F.explode(dates))
    age = F.date_diff("at", "order_date")
    past = F.when(age > 0, age)
    return days.groupBy("customer_id", "at").agg(
        F.min(past).alias("since_last"), F.max(past).alias("since_first"), F.count(past).alias("days"),
        *[F.count_if(past <= span).alias(f"days_{span}") for span in RECENT_DAYS],
        F.bool_or((age <= 0) & (F.col("order_date") < F.add_months("at", months))).alias("reordered"),
    ).filter("days > 0")


def reorder_propensity(spark: SparkSession, orders: DataFrame, cut_off: date, months: int = 3) -> DataFrame:
    """``customer_id, reorder_probability, reordered`` for every customer with an order before ``cut_off``.

    A logistic regression learns from how customers behaved on earlier dates and whether they
    ordered in the months after, all of which lie before the cut-off. It then scores
    them as they stood on the cut-off. ``reordered`` says what happened and is only there to judge the
    scores. Where the past holds customers of one kind only, or none, all get
    the share that reordered, drawn towards one half by one customer of each kind.

    The behaviour table is written once, so that fitting reads it instead of repeating the joins behind ``orders``.
    """
    table = work_dir(spark, "order-behaviour")
    order_behaviour(orders, cut_off, months).write.parquet(table)
    known = spark.read.parquet(table).withColumns({f"log_{c}": F.log1p(c) for c in COUNTS}).withColumn(
        "days_a_month", F.col("days") * 30 / (F.col("since_first") + 30)).withColumn("label", F.col("reordered").cast("double"))
    known = VectorAssembler(inputCols=[*[f"log_{c}" for c in COUNTS], "days_a_month"], outputCol="features").transform(known)
    past, now = known.filter(F.col("at") < F.lit(cut_off)), known.filter(F.col("at") == F.lit(cut_off))
    seen = past.agg(F.count(F.lit(1)).alias("rows"), F.count_if("reordered").alias("reordered")).first()
    if 0 < seen["reordered"] < seen["rows"]:
        # A fitted model holds the session, which cannot be sent to tasks once a write was observed; a loaded one does not.
        LogisticRegression(regParam=0.001, maxIter=50).fit(past).save(f"{table}-model")
        model = LogisticRegressionModel.load(f"{table}-model")
        now, chance = model.transform(now), vector_to_array("probability")[1]
    else:
        chance = F.lit((seen["reordered"] + 1) / (seen["rows"] + 2))
    return now.select("customer_id", chance.alias("reorder_probability"), "reordered")
