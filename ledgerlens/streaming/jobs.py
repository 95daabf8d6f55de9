"""Structured Streaming versions of the line pricing and running reports.

Order lines (or customer records) are read as a stream of Parquet files.
Each job reuses the batch expressions, so a streamed result equals the batch
report over the same rows however the rows are split into micro-batches:
sums are exact decimals, which are associative.

Fault tolerance comes from the checkpoint folder of each query: the source
log records which files each micro-batch read, and the state store keeps the
running aggregates.  A restarted query resumes after the last committed
batch, so no row is lost or counted twice.

* Line tables append through the file sink, whose own log makes each batch's
  output visible exactly once.
* Running aggregates run in complete mode and write the full current result
  of each batch as a new version in ``foreachBatch``; a batch replayed after a
  failure writes the same version again, and :func:`read_running_report`
  reads the newest complete one.  Results are bounded by the number of categories, stores,
  months or countries, never by the number of lines.
* No watermark is set: late rows must still update months and groups that
  were already reported, and the state is bounded by the group count.  The
  customer-count job keeps the distinct (country, customer) keys it has seen
  as state; on a cluster use the RocksDB state store provider
  (``spark.sql.streaming.stateStore.providerClass``) so that state lives on
  local disk of the executors and in the checkpoint, not in the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import money
from ledgerlens.operators.dimensions import with_products
from ledgerlens.operators.financials import line_financials
from ledgerlens.operators.summaries import profit_finish, profit_partials
from ledgerlens.plans.profitability.reports import order_line_financials
from ledgerlens.session import new_output_folder
from ledgerlens.sources.schemas import CUSTOMERS, ORDER_LINES, require_columns
from ledgerlens.sources.tables import StarSchema


#: Bytes of files that one micro-batch takes at most.
BATCH_BYTES = 256 << 30


def read_file_stream(spark: SparkSession, source: str, schema: T.StructType, base_path: str | None = None,
                     max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """A stream of Parquet files under ``source`` (a folder or a glob).

    A backlog is worked off in batches of about ``max_bytes_per_trigger``, or of
    ``max_files_per_trigger`` files if that is given, so a failure repeats one batch only.  Files that lack a declared
    column raise an error.
    """
    existing = spark.read.option("basePath", base_path) if base_path else spark.read
    require_columns(existing.parquet(source), schema.names, source)
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(source)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _new_version_in(path: str):
    """Write each batch's result as one file in a folder of its own, so that the one before stays readable.

    Only finished rows are brought together: the running sums stay with the tasks that hold their state.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(f"{path}/version={batch_id}")
    return write


def read_running_report(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result of a running report."""
    newest = spark.read.parquet(path).agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{path}/version={newest}")


def _complete_to_table(result: DataFrame, table_path: str, checkpoint: str, trigger: dict | None,
                       name: str | None = None) -> StreamingQuery:
    writer = result.writeStream.outputMode("complete").foreachBatch(_new_version_in(table_path)) \
        .option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


# --- line table -----------------------------------------------------------------

def start_order_line_financials(lines: DataFrame, table_path: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Price streamed lines and append them to a Parquet table."""
    writer = order_line_financials(lines).writeStream.format("parquet").outputMode("append") \
        .option("path", table_path).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def incremental_order_line_financials(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                                      base_path: str | None = None) -> DataFrame:
    """Price only the order-line files not processed by an earlier run.

    Runs the file stream once with an ``availableNow`` trigger: every file
    that arrived since the last run is priced and appended, then the query
    stops.  The checkpoint remembers finished files, so reruns, stops and
    restarts never lose or repeat a row.  Returns the table as it now is.
    """
    lines = read_file_stream(spark, source, ORDER_LINES, base_path)
    query = start_order_line_financials(lines, table_path, checkpoint, {"availableNow": True})
    query.awaitTermination()
    return spark.read.parquet(table_path)


# --- running aggregates ------------------------------------------------------------

def running_category_profitability(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per-category profitability of a line stream (products are a static lookup)."""
    priced = line_financials(lines.select("productkey", "quantity", "netprice", "unitcost"))
    joined = with_products(priced, products, ["categoryname"])
    agg = joined.groupBy("categoryname").agg(*profit_partials())
    return profit_finish(agg, ["categoryname"])


def running_store_revenue(lines: DataFrame) -> DataFrame:
    priced = line_financials(lines.select("storekey", "quantity", "netprice", "unitcost"))
    return priced.groupBy("storekey").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
        money.total(F.col("revenue")).alias("revenue"),
        money.total(F.col("profit")).alias("profit"),
    )


def running_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per order month; late rows update their own month."""
    priced = line_financials(lines.select("orderdate", "quantity", "netprice", "unitcost"))
    return priced.groupBy(F.year("orderdate").alias("year"), F.month("orderdate").alias("month_number")).agg(
        F.count(F.lit(1)).alias("line_count"),
        money.total(F.col("revenue")).alias("revenue"),
        money.total(F.col("profit")).alias("profit"),
    )


def running_customers_by_country(customers: DataFrame) -> DataFrame:
    """Distinct customers per country of a customer-record stream.

    Records are deduplicated on (country, customer key) in state first, so a
    record arriving again, in the same batch or a later one, counts once.
    """
    seen = customers.select(F.col("countryfull").alias("country"), "customerkey").dropDuplicates(
        ["country", "customerkey"])
    return seen.groupBy("country").agg(F.count(F.lit(1)).alias("customer_count"))


def start_running_report(result: DataFrame, table_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the full result of a running aggregate up to date; see :func:`read_running_report`."""
    return _complete_to_table(result, table_path, checkpoint, trigger)


# --- runs over a folder of tables ----------------------------------------------------

def _table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    base = folder.rstrip("/")
    return read_file_stream(spark, f"{base}/{name}.parquet*", schema, base_path=base)


def _drain(spark: SparkSession, name: str, start, read=read_running_report) -> DataFrame:
    out = new_output_folder(spark, name)
    query = start(f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    return read(spark, f"{out}/table")


def run_streaming_order_line_financials(spark: SparkSession, folder: str) -> DataFrame:
    lines = _table_stream(spark, folder, "order_lines", ORDER_LINES)
    return _drain(spark, "streamed_line_financials",
                  lambda table, ck: start_order_line_financials(lines, table, ck),
                  lambda session, table: session.read.parquet(table))


def run_incremental_order_line_financials(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output_folder(spark, "incremental_line_financials")
    base = folder.rstrip("/")
    return incremental_order_line_financials(spark, f"{base}/order_lines.parquet*", f"{out}/table",
                                             f"{out}/checkpoint", base_path=base)


def run_streaming_category_profitability(spark: SparkSession, folder: str) -> DataFrame:
    lines = _table_stream(spark, folder, "order_lines", ORDER_LINES)
    result = running_category_profitability(lines, StarSchema(spark, folder).products)
    return _drain(spark, "streamed_category_profitability",
                  lambda table, ck: start_running_report(result, table, ck))


def run_streaming_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    result = running_store_revenue(_table_stream(spark, folder, "order_lines", ORDER_LINES))
    return _drain(spark, "streamed_store_revenue", lambda table, ck: start_running_report(result, table, ck))


def run_streaming_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    result = running_monthly_revenue(_table_stream(spark, folder, "order_lines", ORDER_LINES))
    return _drain(spark, "streamed_monthly_revenue", lambda table, ck: start_running_report(result, table, ck))


def run_streaming_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    result = running_customers_by_country(_table_stream(spark, folder, "customers", CUSTOMERS))
    return _drain(spark, "streamed_customers_by_country",
                  lambda table, ck: start_running_report(result, table, ck))
