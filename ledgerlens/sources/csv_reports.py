"""CSV export of reports, with text kept byte for byte.

Spark's CSV defaults trim white space on write and escape quotes with a
backslash.  Reports carry names with trailing spaces, commas, quotes, line
breaks and non-ASCII letters, so every export quotes every field, doubles
embedded quotes, never trims, and writes null as an empty field.  Reading
back uses the same options, the report's own schema and multi-line records.

A report has no use for the difference between an empty text and a missing one, but a table may.
``write_table_csv`` and ``read_table_csv`` therefore leave null without quotes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
}

WRITE_OPTIONS = {**CSV_OPTIONS, "quoteAll": "true"}

READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write a report as a CSV file set with a header, replacing old output."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV file set written by :func:`write_report_csv`."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def _quoted(value: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(value.cast("string"), F.lit('"'), F.lit('""')), F.lit('"'))


def write_table_csv(df: DataFrame, path: str) -> None:
    """Write a table as a CSV file set with a header, replacing old output; null stays apart from every text.

    Spark's own CSV writer quotes nulls as soon as it quotes everything, so the lines are put together here.
    A table of a single column cannot hold null, since its line would be blank.
    """
    header = F.concat_ws(",", *(_quoted(F.lit(c)) for c in df.columns))
    line = F.concat_ws(",", *(F.coalesce(_quoted(F.col(f"`{c}`")), F.lit("")) for c in df.columns))
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0  # of its task, and so of its file
    lines = df.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line).alias("line"))
    lines.write.mode("overwrite").text(path)


def read_table_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV file set written by :func:`write_table_csv`.

    Unquoted empty fields stand for a value that no field has, and fields with that value are null.
    """
    options = READ_OPTIONS | {"nullValue": uuid.uuid4().hex, "emptyValue": "", "lineSep": "\n"}
    return spark.read.schema(schema).options(**options).csv(path)
