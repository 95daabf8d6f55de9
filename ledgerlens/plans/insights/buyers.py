"""Which customers will order again within a year, learned from what happened the year before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import shared_folder
from ledgerlens.sources.tables import StarSchema

YEAR = dt.timedelta(days=365)
#: None depends much on how far back the lines go, so that they mean the same a year later.
FEATURES = ["pace", "order_days", "recent_days", "since_last", "ended"]


def _known_at(summary: DataFrame, name: str, day: dt.date) -> DataFrame:
    """The features of all customers who had ordered by ``day``, in one vector."""
    known = summary.where(f"{name}.order_days > 0").select(
        "customerkey", "reordered_then", "reordered",
        F.log1p(F.col(f"{name}.order_days") * 365 / (F.datediff(F.lit(day), f"{name}.first") + 365)).alias("pace"),
        F.log1p(f"{name}.order_days").alias("order_days"),
        F.log1p(f"{name}.recent_days").alias("recent_days"),
        F.log1p(F.datediff(F.lit(day), f"{name}.last")).alias("since_last"),
        F.coalesce((F.col("enddt") <= F.lit(day)).cast("double"), F.lit(0.0)).alias("ended"))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)


def next_year_buyer_scores(order_lines: DataFrame, customers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The probability that each customer known at ``as_of`` orders in the 365 days after it, and whether they did.

    A logistic regression learns from the customers known a year before ``as_of`` who ordered
    by then; no later line plays a part in a score.  Days with orders count, so repeated lines change nothing.
    By default ``as_of`` lies 365 days before the last order.  If nobody, or everybody, of those
    known a year before ordered again, there is nothing to tell customers apart by, and all get that share (one half
    if nobody was known).
    """
    spark = order_lines.sparkSession
    as_of = as_of or (order_lines.agg(F.max("orderdate")).first()[0] or dt.date(1970, 1, 1) + YEAR) - YEAR
    before = as_of - YEAR

    def history(day: dt.date) -> Column:
        known = F.col("orderdate") <= F.lit(day)
        return F.struct(
            F.count_if(known).alias("order_days"), F.count_if(known & (F.col("orderdate") > F.lit(day - YEAR))).alias("recent_days"),
            F.min(F.when(known, F.col("orderdate"))).alias("first"), F.max(F.when(known, F.col("orderdate"))).alias("last"))

    days = order_lines.where(F.col("customerkey").isNotNull() & (F.col("orderdate") <= F.lit(as_of + YEAR)))
    ended = customers.groupBy("customerkey").agg(F.max("enddt").alias("enddt"))
    shared_folder(spark)  # a local session gets its checkpoint folder here
    summary = days.select("customerkey", "orderdate").distinct().groupBy("customerkey").agg(
        history(before).alias("then"), history(as_of).alias("now"),
        F.max(F.col("orderdate").between(before + dt.timedelta(days=1), as_of)).alias("reordered_then"),
        F.max(F.col("orderdate") > F.lit(as_of)).alias("reordered"),
    ).join(ended, "customerkey", "left").checkpoint()

    past = _known_at(summary, "then", before).withColumn("label", F.col("reordered_then").cast("double"))
    share = past.agg(F.avg("label")).first()[0]
    known = _known_at(summary, "now", as_of)
    if share in (None, 0.0, 1.0):
        return known.select("customerkey", F.lit(0.5 if share is None else share).alias("score"), "reordered")
    model = LogisticRegression(regParam=1e-4).fit(past)
    score = F.round(vector_to_array("probability")[1], 6)  # the last digits depend on the order of sums
    return model.transform(known).select("customerkey", score.alias("score"), "reordered")


def run_next_year_buyer_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return next_year_buyer_scores(t.order_lines, t.customers)
