"""Jobs that build tables for later analyses: one record per customer, a priced sales table, restated reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ledgerlens.functions import money
from ledgerlens.functions.cohorts import cohort_bucket, cohort_year
from ledgerlens.operators.dimensions import broadcast_if_small, with_products
from ledgerlens.operators.financials import EXTENDED, line_financials
from ledgerlens.operators.rollup import rollup_through_customers
from ledgerlens.plans.customers import reports as customer_reports
from ledgerlens.plans.quality.jobs import LINE_COLUMNS, LINE_KEY, quarantine_reason, with_reference_flags
from ledgerlens.plans.stores import reports as store_reports
from ledgerlens.plans.studies import export_reports
from ledgerlens.session import in_portions, new_output_folder
from ledgerlens.sources.schemas import CUSTOMERS
from ledgerlens.sources.tables import StarSchema


def customer_master(customers: DataFrame) -> DataFrame:
    """One record per customer key: the values its rows agree on, and the names of the columns where they differ.

    Region names that differ only in case or outer white space first get the spelling that most customers of the country have.
    """
    name = F.regexp_replace("statefull", r"^\s+|\s+$", "")
    rows = customers.withColumns({"statefull": name, "folded": F.lower(name)})
    spellings = rows.where("statefull IS NOT NULL").groupBy("country", "folded", "statefull").agg(F.countDistinct("customerkey").alias("n"))
    spellings = spellings.groupBy("country", "folded").agg(F.min(F.struct(-F.col("n"), "statefull"))["statefull"].alias("spelling"))
    spellings = spellings.select(F.col("country").alias("of_country"), F.col("folded").alias("of_name"), "spelling")
    same = F.col("country").eqNullSafe(F.col("of_country")) & (F.col("folded") == F.col("of_name"))  # no country is one too
    rows = rows.join(broadcast_if_small(spellings), same, "left").select(
        *(F.col("spelling").alias("statefull") if c == "statefull" else c for c in CUSTOMERS.names))
    columns = [c for c in CUSTOMERS.names if c != "customerkey"]
    merged = rows.groupBy("customerkey").agg(
        F.count("*").alias("record_count"), *(f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)))
    differs = {c: F.col(f"min_{c}") != F.col(f"max_{c}") for c in columns}
    conflicts = F.array_compact(F.array(*(F.when(differs[c], F.lit(c)) for c in sorted(columns))))
    agreed = {c: F.when(~differs[c], F.col(f"min_{c}")).alias(c) for c in columns}
    order = ["gender", "givenname", "middleinitial", "surname", "streetaddress", "city", "state", "statefull", "zipcode", "country",
             "countryfull", "continent", "birthday", "startdt", "enddt", "occupation", "company"]
    return merged.select("customerkey", *(agreed[c] for c in order), "record_count", conflicts.alias("conflicts"))


def load_sales(t: StarSchema, output: str) -> DataFrame:
    """Write the distinct order lines below ``output`` and reconcile them with the lines read, per order year.

    ``loaded`` holds the priced lines and ``rejected`` those set aside, with the reason; ``copies`` says how often a line was
    read.  A rerun replaces both tables.
    """
    lines = in_portions(t.order_lines, *LINE_KEY).groupBy(*LINE_COLUMNS).agg(F.count("*").alias("copies"))
    stores = t.stores.select("storekey", F.lit(True).alias("has_store"))
    flagged = with_reference_flags(lines, t.products, t.customers, t.calendar_days).join(broadcast_if_small(stores), "storekey", "left")
    reason = F.coalesce(quarantine_reason(), F.when(F.col("has_store").isNull(), "unknown_store"))
    checked = line_financials(flagged.withColumn("reason", reason)).select(*LINE_COLUMNS, "copies", "revenue", "profit", "reason")
    checked = checked.persist(StorageLevel.DISK_ONLY)  # both tables come from one pass over the lines
    tables = {"loaded": checked.where("reason IS NULL").drop("reason"), "rejected": checked.where("reason IS NOT NULL").drop("revenue", "profit")}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{output}/{name}")
    checked.unpersist()
    loaded, rejected = (t.spark.read.schema(table.schema).parquet(f"{output}/{name}") for name, table in tables.items())
    every = loaded.withColumn("loaded", F.lit(True)).unionByName(rejected.drop("reason").withColumn("loaded", F.lit(False)), allowMissingColumns=True)
    return every.groupBy(F.year("orderdate").alias("year")).agg(
        F.sum("copies").alias("rows_read"), F.sum(F.col("copies") - 1).alias("repeats_dropped"),
        F.count_if(~F.col("loaded")).alias("rows_rejected"), F.count_if("loaded").alias("rows_loaded"),
        money.total(F.col("revenue")).alias("revenue"), money.total(F.col("profit")).alias("profit"))


def extended_basis_restatement(t: StarSchema, output: str) -> DataFrame:
    """Revenue and rank of each cohort, state, category and store without and with quantity.

    Also writes the customer and store reports on the extended basis as CSV below ``output``.
    """
    ol, cu, pr, st = t.order_lines, t.customers, t.products, t.stores
    export_reports(t.spark, {
        "state_category_spend": lambda: customer_reports.state_category_spend(ol, cu, pr, basis=EXTENDED),
        "cohort_top_category": lambda: customer_reports.cohort_top_category(ol, cu, pr, basis=EXTENDED),
        "cohort_value": lambda: customer_reports.cohort_value(ol, cu, basis=EXTENDED),
        "state_cohort_value": lambda: customer_reports.state_cohort_value(ol, cu, basis=EXTENDED),
        "cohort_top_product": lambda: customer_reports.cohort_top_product(ol, cu, pr, basis=EXTENDED),
        "store_size_profitability": lambda: store_reports.store_size_profitability(ol, st, basis=EXTENDED),
        "country_store_footprint": lambda: store_reports.country_store_footprint(ol, st, basis=EXTENDED),
    }, output)
    lines = line_financials(ol.select("customerkey", "productkey", "storekey", "quantity", "netprice", "unitcost")).withColumn(
        "unit", money.exact("netprice"))
    sums = [F.sum("unit").alias("unit"), F.sum("revenue").alias("revenue")]
    people = rollup_through_customers(lines, cu, [], {"cohort": cohort_bucket(cohort_year("startdt")), "state": F.col("statefull")}, sums)
    shops = lines.groupBy("storekey").agg(*sums).join(broadcast_if_small(st.select("storekey")), "storekey")

    def of(rows: DataFrame, dimension: str, member: Column) -> DataFrame:
        return rows.groupBy(member.cast("string").alias("member")).agg(*sums).withColumn("dimension", F.lit(dimension))

    every = reduce(DataFrame.unionByName, [
        of(people, "cohort", F.col("cohort")), of(people, "state", F.col("state")),
        of(with_products(lines, pr, ["categoryname"]), "category", F.col("categoryname")), of(shops, "store", F.col("storekey"))])
    rank = lambda c: F.rank().over(Window.partitionBy("dimension").orderBy(F.col(c).desc_nulls_first()))
    return every.withColumns({"unit_rank": rank("unit"), "extended_rank": rank("revenue")}).select(
        "dimension", "member", F.round("unit", 2).cast(money.TOTAL).alias("unit_revenue"),
        F.col("revenue").cast(money.TOTAL).alias("extended_revenue"), "unit_rank", "extended_rank")


def run_customer_master_build(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the merged customers as a table and return it as read back."""
    output = output or new_output_folder(spark, "customer_master")
    master = customer_master(StarSchema(spark, folder).customers)
    master.write.mode("overwrite").parquet(output)
    return spark.read.schema(master.schema).parquet(output)


def run_sales_mart_load(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return load_sales(StarSchema(spark, folder), output or new_output_folder(spark, "sales_mart"))


def run_extended_basis_restatement(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return extended_basis_restatement(StarSchema(spark, folder), output or new_output_folder(spark, "extended_basis"))
