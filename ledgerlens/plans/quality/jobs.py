"""Data-quality jobs over loaded order lines.

Loaded order lines are dirty: whole rows repeat, some lines come again with
a corrected quantity, amounts can be missing, and keys can point at rows the
dimensions lack.  These jobs measure that (one summary row), remove exact
repeats, and split the lines into accepted and quarantined sets with a
reason for each quarantined row.

Existence checks against products and the calendar are broadcast joins of
fixed-size tables; the check against customers joins their *distinct* keys,
so a customer stored twice never doubles a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import money
from ledgerlens.operators.dimensions import broadcast_if_small
from ledgerlens.session import in_portions, new_output_folder, shared_folder
from ledgerlens.sources.schemas import ORDER_LINES
from ledgerlens.sources.tables import StarSchema, read_table

LINE_COLUMNS = [f.name for f in ORDER_LINES.fields]
LINE_KEY = ["orderkey", "linenumber"]

# Quarantine reasons, in the order they are checked; the first that applies wins.
MISSING_AMOUNT = "missing_amount"
UNKNOWN_PRODUCT = "unknown_product"
UNKNOWN_CUSTOMER = "unknown_customer"
UNDATED = "undated"


# Largest number of unknown customer keys that is broadcast (8 bytes each);
# above it the lines are joined to them with a sort-merge join.
UNKNOWN_KEYS_BROADCAST_LIMIT = 2_000_000


def unknown_customer_keys(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct customer keys of the lines that have no row in ``customers``.

    Only keys move: the lines' distinct keys (partial aggregation first) meet
    the customers' distinct keys.  The test is written as a left join and a
    null filter rather than an anti join, which the optimizer would move
    below the distinct and so shuffle one key per line.
    """
    used = lines.select("customerkey").distinct()
    known = customers.select("customerkey").distinct().withColumn("_known", F.lit(True))
    return used.join(known, "customerkey", "left").where(F.col("_known").isNull()).select("customerkey")


def with_reference_flags(lines: DataFrame, products: DataFrame, customers: DataFrame,
                         calendar_days: DataFrame,
                         unknown_keys_limit: int = UNKNOWN_KEYS_BROADCAST_LIMIT) -> DataFrame:
    """Add boolean ``has_product``, ``has_customer`` and ``has_date`` columns.

    Products and the calendar are fixed-size broadcasts.  For customers, the
    set of unknown customer keys is found first and counted; when it holds
    at most ``unknown_keys_limit`` keys it is broadcast, so the lines are
    flagged where they are read, without a shuffle.  A larger set is joined
    with a sort-merge join instead.
    """
    product_keys = products.select("productkey", F.lit(True).alias("has_product"))
    days = calendar_days.select(F.col("date").alias("orderdate"), F.lit(True).alias("has_date"))
    shared_folder(lines.sparkSession)  # a local session gets its checkpoint folder here
    unknown = unknown_customer_keys(lines, customers).withColumn("no_customer", F.lit(True)).checkpoint()
    if unknown.count() <= unknown_keys_limit:
        unknown = F.broadcast(unknown)
    flagged = (
        lines.join(broadcast_if_small(product_keys), "productkey", "left")
        .join(unknown, "customerkey", "left")
        .join(broadcast_if_small(days), "orderdate", "left")
    )
    return flagged.withColumns({
        "has_product": F.coalesce("has_product", F.lit(False)),
        "has_customer": F.col("no_customer").isNull(),
        "has_date": F.coalesce("has_date", F.lit(False)),
    }).drop("no_customer")


def missing_amount() -> Column:
    return F.col("quantity").isNull() | F.col("netprice").isNull() | F.col("unitcost").isNull()


def quarantine_reason() -> Column:
    """The first failed check of a flagged line, or null if it passes all."""
    return (F.when(missing_amount(), F.lit(MISSING_AMOUNT))
            .when(~F.col("has_product"), F.lit(UNKNOWN_PRODUCT))
            .when(~F.col("has_customer"), F.lit(UNKNOWN_CUSTOMER))
            .when(~F.col("has_date"), F.lit(UNDATED)))


def classify_order_lines(lines: DataFrame, products: DataFrame, customers: DataFrame,
                         calendar_days: DataFrame) -> DataFrame:
    """Every line with its 13 columns and ``reason`` (null when accepted)."""
    flagged = with_reference_flags(lines, products, customers, calendar_days)
    return flagged.select(*LINE_COLUMNS, quarantine_reason().alias("reason"))


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())


def accepted_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).drop("reason")


def write_quarantine(lines: DataFrame, products: DataFrame, customers: DataFrame,
                     calendar_days: DataFrame, accepted_path: str, quarantined_path: str) -> None:
    """Write accepted and quarantined lines as two Parquet tables.

    Only the unknown customer keys are found once and kept, in the session's checkpoint
    folder.  Each table is then written straight from the scan of the lines.
    """
    classified = classify_order_lines(lines, products, customers, calendar_days)
    accepted_lines(classified).write.mode("overwrite").parquet(accepted_path)
    quarantined_lines(classified).write.mode("overwrite").parquet(quarantined_path)


def distinct_order_lines(lines: DataFrame) -> DataFrame:
    """Exact repeats removed; corrections (same key, other values) all kept.

    Few lines repeat, so they are brought together by line key first: to look for
    repeats where the lines are read would take a table of all of them in memory.
    """
    return in_portions(lines.select(*LINE_COLUMNS), *LINE_KEY).distinct()


def write_distinct_order_lines(lines: DataFrame, path: str) -> None:
    distinct_order_lines(lines).write.mode("overwrite").parquet(path)


def with_load_position(scanned: DataFrame, batch: Column | None = None) -> DataFrame:
    """Add where each row was loaded: its batch, its file and its index within that file.

    ``scanned`` must be the Parquet scan itself, before any shuffle, since
    the position comes from the scan's hidden ``_metadata`` column.  File names don't
    tell the order of appends, so a table that was loaded in several batches needs ``batch``:
    a load time or number, or what a batch's folder is called.  Within one batch, files follow their paths.
    """
    return scanned.select(
        "*",
        (F.lit(0) if batch is None else batch).alias("load_batch"),
        F.col("_metadata.file_path").alias("load_file"),
        F.col("_metadata.row_index").alias("load_row"),
    )


def latest_line_versions(positioned: DataFrame) -> DataFrame:
    """One row per (orderkey, linenumber): the version loaded last.

    A corrected line arrives again with a new quantity, and only its place
    in the files tells it is newer.  The latest version is the maximum of a
    struct that leads with the load position, which is unique per row, so
    no two rows tie, and no group is ever collected whole.  Where few lines come
    again, ``positioned`` should be dealt out by key first, to sort in little memory.
    """
    rest = [c for c in LINE_COLUMNS if c not in LINE_KEY]
    latest = F.max(F.struct("load_batch", "load_file", "load_row", *rest)).alias("latest")
    return positioned.groupBy(*LINE_KEY).agg(latest).select(
        *LINE_KEY, *[F.col(f"latest.{c}").alias(c) for c in rest])


def _unknown_customer_lines(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: the number of lines whose customer key is not in ``customers``.

    Lines are counted per customer key first (partial aggregation makes a hot
    customer one row per task), so the anti join only meets one row per
    buying customer, never the lines themselves.
    """
    per_customer = lines.groupBy("customerkey").agg(F.count(F.lit(1)).alias("n"))
    known = customers.select("customerkey").distinct().withColumn("_known", F.lit(True))
    unknown = per_customer.join(known, "customerkey", "left").where(F.col("_known").isNull())
    return unknown.agg(F.sum("n").alias("unknown_customer_count"))


def financial_integrity_check(lines: DataFrame, products: DataFrame, customers: DataFrame,
                              calendar_days: DataFrame) -> DataFrame:
    """One summary row of counts and the profit range over all lines.

    Plan: the lines are first grouped to distinct rows with their
    multiplicity.  Partial aggregation runs before that shuffle, so copies of
    a row collapse in each task before they move, however many copies there
    are.  Product and calendar flags come from broadcast joins of the
    distinct rows, which are then grouped per (orderkey, linenumber) to
    count conflicting versions.  The customer check runs on per-customer
    line counts instead of on the lines (see :func:`_unknown_customer_lines`),
    and the two one-row results are merged at the end.
    """
    rows = lines.select(*LINE_COLUMNS)
    distinct_rows = rows.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    product_keys = products.select("productkey", F.lit(True).alias("has_product"))
    days = calendar_days.select(F.col("date").alias("orderdate"), F.lit(True).alias("has_date"))
    flagged = (
        distinct_rows.join(broadcast_if_small(product_keys), "productkey", "left")
        .join(broadcast_if_small(days), "orderdate", "left")
        .withColumn("profit", money.extended_profit())
    )
    copies = F.col("copies")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, copies).otherwise(0))

    per_key = flagged.groupBy("orderkey", "linenumber").agg(
        F.sum(copies).alias("lines"),
        F.count(F.lit(1)).alias("versions"),
        weighted(missing_amount()).alias("missing"),
        weighted(F.col("netprice") == 0).alias("free"),
        weighted(F.col("profit") <= 0).alias("loss"),
        weighted(F.col("has_product").isNull()).alias("no_product"),
        weighted(F.col("has_date").isNull()).alias("no_date"),
        F.min("profit").alias("min_profit"),
        F.max("profit").alias("max_profit"),
    )
    line_summary = per_key.agg(
        F.sum("lines").alias("line_count"),
        (F.sum("lines") - F.sum("versions")).alias("repeated_row_count"),
        F.count(F.when(F.col("versions") >= 2, 1)).alias("conflicting_key_count"),
        F.sum("missing").alias("missing_amount_count"),
        F.sum("free").alias("free_line_count"),
        F.sum("loss").alias("loss_line_count"),
        F.sum("no_product").alias("unknown_product_count"),
        F.sum("no_date").alias("undated_count"),
        F.min("min_profit").alias("min_profit"),
        F.max("max_profit").alias("max_profit"),
    )
    both = line_summary.unionByName(_unknown_customer_lines(lines, customers), allowMissingColumns=True)
    counts = ["line_count", "repeated_row_count", "conflicting_key_count", "missing_amount_count",
              "free_line_count", "loss_line_count", "unknown_product_count", "unknown_customer_count",
              "undated_count"]
    return both.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.min("min_profit").cast(money.AMOUNT).alias("min_profit"),
        F.max("max_profit").cast(money.AMOUNT).alias("max_profit"),
    )


# --- readers from a folder of tables ---------------------------------------

def run_financial_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return financial_integrity_check(t.order_lines, t.products, t.customers, t.calendar_days)


def run_order_lines_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Write the distinct lines to a fresh table and return it as read back."""
    path = new_output_folder(spark, "order_lines_distinct")
    write_distinct_order_lines(StarSchema(spark, folder).order_lines, path)
    return spark.read.schema(ORDER_LINES).parquet(path)


def run_order_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted and quarantined tables; return the quarantined one."""
    t = StarSchema(spark, folder)
    base = new_output_folder(spark, "order_lines_checked")
    write_quarantine(t.order_lines, t.products, t.customers, t.calendar_days,
                     f"{base}/accepted", f"{base}/quarantined")
    return spark.read.parquet(f"{base}/quarantined")


def run_latest_line_versions(spark: SparkSession, folder: str) -> DataFrame:
    return latest_line_versions(in_portions(with_load_position(read_table(spark, folder, "order_lines")), *LINE_KEY))
