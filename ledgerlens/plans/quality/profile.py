"""A profile of every column of the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.tables import StarSchema

TABLES = ["order_lines", "customers", "products", "stores", "calendar_days"]


def column_profile(table: DataFrame) -> DataFrame:
    """Rows, nulls, different values, rows with the most frequent value and untidy texts of each column, all exact.

    One pass: the columns become rows of name and value, which are counted before they move, so that a frequent value is one
    row per task.  An untidy text is empty, or begins or ends with a space, tab or line break.
    """
    columns = {f.name: f for f in table.schema}
    cells = table.select(F.explode(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns))).alias("cell")).select("cell.*")
    values = cells.groupBy("column_name", "value").agg(F.count("*").alias("many"))
    texts = [c for c, field in columns.items() if isinstance(field.dataType, T.StringType)]
    known, text = F.col("value").isNotNull(), F.col("column_name").isin(texts)
    untidy = known & F.expr(r"value = '' OR value RLIKE '^[ \\t\\r\\n]' OR value RLIKE '[ \\t\\r\\n]\\z'")
    count = lambda condition: F.sum(F.when(condition, F.col("many")).otherwise(0))
    found = values.groupBy("column_name").agg(
        F.sum("many").alias("row_count"), count(~known).alias("null_count"), F.count_if(known).alias("distinct_count"),
        F.max(F.when(known, F.col("many"))).alias("top_count"), count(untidy).alias("untidy_count"))
    names = table.sparkSession.createDataFrame([(c, c in texts) for c in columns], "column_name string, is_text boolean")
    counts = ["row_count", "null_count", "distinct_count", "top_count"]
    return names.join(found, "column_name", "left").select(
        "column_name", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.when(F.col("is_text"), F.coalesce("untidy_count", F.lit(0))).cast("long").alias("untidy_count"))


def source_tables_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """The profiles of several tables, by name."""
    profiles = [column_profile(table).select(F.lit(name).alias("table_name"), "*") for name, table in tables.items()]
    return reduce(DataFrame.unionByName, profiles)


def run_source_tables_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return source_tables_profile({name: getattr(t, name) for name in TABLES})
