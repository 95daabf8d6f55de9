"""Customers who stop buying, reported while order lines stream in.

The state of a customer is the set of days with a purchase, which no number of lines makes longer than the
calendar.  Customers with neighbouring keys share a state, since each state costs a call.  A timer reports a lapse once the
newest order day of all lines has passed it.  That clock runs in rows of its own:
purchases carry no event time, so none is too late, and a late one changes or withdraws what was reported.
Each report replaces the customer's earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlens.session import new_output_folder
from ledgerlens.sources.schemas import ORDER_LINES
from ledgerlens.streaming.jobs import read_file_stream

DAY_MS = 86_400_000
#: Customer keys that share a state.
TOGETHER = 256
REPORT = "customerkey long, lapses array<struct<last_purchase: int, returned_on: int>>"


def _purchase_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different purchase days of each customer in a batch, and a row without a customer for its newest order day."""
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.table({"customerkey": batch.column(0), "day": batch.column(1)})
        bought = table.filter(batch.column(2)).group_by(["customerkey", "day"]).aggregate([])
        newest = pc.max(table["day"]).as_py()
        clock = pa.array([None] * bought.num_rows + [newest * DAY_MS * 1_000], pa.timestamp("us", "UTC"))
        yield pa.RecordBatch.from_arrays([pa.array([*bought["customerkey"].to_pylist(), None], pa.int64()),
                                          pa.array([*bought["day"].to_pylist(), newest], pa.int32()), clock], ["customerkey", "day", "clock"])


def lapses_of(customers: np.ndarray, days: np.ndarray, gap: int, today: int) -> dict[int, list[dict]]:
    """Each customer's gaps of more than ``gap`` days after a purchase, the one that lasts until ``today`` included.

    ``customers`` and ``days`` are sorted by customer, then by day.
    """
    last = np.append(customers[1:] != customers[:-1], True)
    after = np.append(days[1:], 0)
    found: dict[int, list[dict]] = {}
    for k in np.flatnonzero(np.where(last, today, after) - days > gap).tolist():
        lapse = {"last_purchase": int(days[k]), "returned_on": None if last[k] else int(after[k])}
        found.setdefault(int(customers[k]), []).append(lapse)
    return found


def start_lapsed_customers(lines: DataFrame, output: str, gap: int = 365, trigger: dict | None = None) -> StreamingQuery:
    """Write changed lapses of customers in ``lines``, a stream, below ``output``; see :func:`read_lapsed_customers`."""

    def update(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None or pd.isna(key[0]):  # the clock
            return
        known, then = state.get if state.exists else (b"", 0)
        before = np.frombuffer(known, np.int64).reshape(2, -1)
        new = [frame[["customerkey", "day"]].to_numpy(np.int64).T for frame in rows]
        bought = np.unique(np.concatenate([before, *new], axis=1), axis=1)
        today = state.getCurrentWatermarkMs() // DAY_MS
        state.update((bought.tobytes(), today))
        newest = bought[1][np.append(bought[0][1:] != bought[0][:-1], True)]
        if len(waiting := newest[today - newest <= gap]):
            state.setTimeoutTimestamp((int(waiting.min()) + gap + 1) * DAY_MS - 1)
        old, found = (lapses_of(*some, gap, day) if some.size else {} for some, day in ((before, then), (bought, today)))
        if changed := [c for c in old.keys() | found.keys() if old.get(c) != found.get(c)]:
            yield pd.DataFrame({"customerkey": changed, "lapses": [found.get(c, []) for c in changed]})

    purchases = lines.select("customerkey", F.unix_date("orderdate").alias("day"), F.coalesce(F.col("quantity") > 0, F.lit(False)).alias("bought"))
    days = purchases.mapInArrow(_purchase_days, "customerkey long, day int, clock timestamp").withWatermark("clock", "0 seconds")
    found = days.withColumn("neighbours", F.floor(F.col("customerkey") / TOGETHER)).groupBy("neighbours").applyInPandasWithState(
        update, REPORT, "bought binary, today long", "update", GroupStateTimeout.EventTimeTimeout)
    writer = found.writeStream.outputMode("update").option("checkpointLocation", f"{output}/checkpoint")
    write = lambda batch, number: batch.write.mode("overwrite").parquet(f"{output}/reports/batch={number}")
    return writer.foreachBatch(write).trigger(**(trigger or {"availableNow": True})).start()


def read_lapsed_customers(spark: SparkSession, output: str, gap: int = 365) -> DataFrame:
    """All lapses that hold now: the last purchase before each, the day it was due, and the next purchase if there is one."""
    reports = spark.read.schema(f"{REPORT}, batch long").parquet(f"{output}/reports")
    newest = reports.groupBy("customerkey").agg(F.max_by("lapses", "batch").alias("lapses"))
    day = F.date_from_unix_date("lapse.last_purchase")
    return newest.select("customerkey", F.explode("lapses").alias("lapse")).select(
        "customerkey", day.alias("last_purchase"), F.date_add(day, gap).alias("lapsed_on"), F.date_from_unix_date("lapse.returned_on").alias("returned_on"))


def run_lapsed_customers_stream(spark: SparkSession, folder: str) -> DataFrame:
    base, output = folder.rstrip("/"), new_output_folder(spark, "lapsed_customers")
    start_lapsed_customers(read_file_stream(spark, f"{base}/order_lines.parquet*", ORDER_LINES, base_path=base), output).awaitTermination()
    return read_lapsed_customers(spark, output)
