"""Category totals that stay right while order lines arrive again, corrected.

A corrected line replaces its earlier version, so each batch adds the new versions to the totals and takes
those they replace back.  Only lines of the batch are looked up, among versions with order keys of the same ranges;
nothing is computed anew from all lines.  Below the output folder lie

* ``versions/batch=N/orders=R``: the lines of batch N, priced, by range of order keys;
* ``totals/version=N``: sums per product after batch N;
* ``report/version=N``: the same per category.

Batch N reads earlier batches only and writes its own folders, so a batch repeated after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import money
from ledgerlens.operators.dimensions import with_products
from ledgerlens.operators.financials import line_financials
from ledgerlens.plans.quality.jobs import LINE_KEY, with_load_position
from ledgerlens.session import new_output_folder
from ledgerlens.sources.schemas import ORDER_LINES
from ledgerlens.sources.tables import StarSchema
from ledgerlens.streaming.jobs import read_file_stream, read_running_report

#: Order keys in a range.  New orders have new keys, so most batches touch few ranges.
RANGE = 10_000_000

POSITION = ["load_file", "load_row"]
VERSIONS = ("orderkey long, linenumber int, load_file string, load_row long, productkey long, revenue decimal(18,2), profit decimal(18,2), "
            "batch long, orders long")
TOTALS = "productkey long, line_count long, revenue decimal(38,2), revenue_lines long, profit decimal(38,2), profit_lines long, version long"
MEASURES = ["line_count", "revenue", "revenue_lines", "profit", "profit_lines"]


def _sums(versions: DataFrame, sign: int) -> DataFrame:
    """Sums per product of versions that come (1) or go (-1)."""
    one = F.lit(sign)
    return versions.groupBy("productkey").agg(
        F.sum(one).alias("line_count"), F.sum(F.col("revenue") * one).alias("revenue"), F.sum(F.when(F.col("revenue").isNotNull(), one)).alias("revenue_lines"),
        F.sum(F.col("profit") * one).alias("profit"), F.sum(F.when(F.col("profit").isNotNull(), one)).alias("profit_lines"))


def _last_versions(versions: DataFrame) -> DataFrame:
    """The version of each line that stands last in the load order: by file, then by row."""
    newest = versions.groupBy(*LINE_KEY).agg(F.max(F.struct(*POSITION, "productkey", "revenue", "profit")).alias("newest"))
    return newest.select(*LINE_KEY, "newest.*")


def category_totals(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Totals per category from those per product; amounts are null if no current line has any."""
    found = with_products(totals, products, ["categoryname"]).groupBy("categoryname").agg(*(F.sum(c).alias(c) for c in MEASURES))
    return found.where("line_count > 0").select(
        "categoryname", "line_count", F.when(F.col("revenue_lines") > 0, F.col("revenue")).cast(money.TOTAL).alias("revenue"),
        F.when(F.col("profit_lines") > 0, F.col("profit")).cast(money.TOTAL).alias("profit"))


def apply_corrections(lines: DataFrame, batch: int, products: DataFrame, output: str) -> None:
    """Take the order lines of one batch, with their load position, into the totals below ``output``."""
    spark = lines.sparkSession
    own = f"{output}/versions/batch={batch}"
    priced = _last_versions(line_financials(lines)).withColumn("orders", F.floor(F.col("orderkey") / RANGE))
    priced.write.mode("overwrite").partitionBy("orders").parquet(own)

    versions = spark.read.schema(VERSIONS).parquet(f"{output}/versions")
    new = versions.where(F.col("batch") == batch).drop("batch")
    ranges = [row.orders for row in new.select("orders").distinct().collect()]  # one row per range
    earlier = versions.where((F.col("batch") < batch) & F.col("orders").isin(ranges))
    old = _last_versions(earlier.join(new.select(*LINE_KEY), LINE_KEY, "left_semi"))
    old = old.select(*LINE_KEY, F.struct(*POSITION).alias("old_position"), F.struct("productkey", "revenue", "profit").alias("old"))
    changed = new.join(old, LINE_KEY, "left").where(F.col("old").isNull() | (F.struct(*POSITION) > F.col("old_position")))
    before = spark.read.schema(TOTALS).parquet(f"{output}/totals").where(F.col("version") < batch)
    last = before.agg(F.max("version")).first()[0]
    parts = before.where(F.col("version") == F.lit(last)).drop("version").unionByName(_sums(changed, 1)).unionByName(
        _sums(changed.where("old IS NOT NULL").select("old.*"), -1))
    parts.groupBy("productkey").agg(*(F.sum(c).alias(c) for c in MEASURES)).write.mode("overwrite").parquet(f"{output}/totals/version={batch}")

    totals = spark.read.schema(TOTALS).parquet(f"{output}/totals").where(F.col("version") == batch)
    category_totals(totals, products).coalesce(1).write.mode("overwrite").parquet(f"{output}/report/version={batch}")


def start_category_profit_corrections(lines: DataFrame, products: DataFrame, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the totals below ``output`` up to date with a stream of order lines that carry their load position.

    The checkpoint below ``output`` remembers which files are done, so that a restart goes on after the last finished batch.
    """
    lines.sparkSession.createDataFrame([], TOTALS).drop("version").write.mode("overwrite").parquet(f"{output}/totals/version=-1")
    columns = [*LINE_KEY, *POSITION, "productkey", "quantity", "netprice", "unitcost"]
    writer = lines.select(columns).writeStream.option("checkpointLocation", f"{output}/checkpoint")
    return writer.foreachBatch(lambda batch, number: apply_corrections(batch, number, products, output)).trigger(**(trigger or {"availableNow": True})).start()


def category_profit_corrections(spark: SparkSession, source: str, products: DataFrame, output: str, base_path: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the order-line files that have arrived since the last run and return the totals per category."""
    lines = with_load_position(read_file_stream(spark, source, ORDER_LINES, base_path, max_files_per_trigger))
    start_category_profit_corrections(lines, products, output).awaitTermination()
    return read_running_report(spark, f"{output}/report")


def run_category_profit_corrections(spark: SparkSession, folder: str) -> DataFrame:
    base = folder.rstrip("/")
    return category_profit_corrections(spark, f"{base}/order_lines.parquet*", StarSchema(spark, folder).products,
                                       new_output_folder(spark, "category_profit_corrections"), base_path=base)
