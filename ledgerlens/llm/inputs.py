"""Reading the text tables these operators work on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that one vectorised step works on; a longer document is a step of its own.
STEP_BYTES = 1 << 20


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` (long) and ``text`` of the rows that have a doc_id."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")


def text_steps(ids: pa.Array, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut a batch into steps of about ``STEP_BYTES``: ids, UTF-8 bytes and the borders of each text in them.

    A null text is empty.
    """
    data = pa.array(texts.fill_null(""), pa.large_string()) if texts.type != pa.large_string() else texts.fill_null("")
    _, offsets, content = data.buffers()
    borders = np.frombuffer(offsets, np.int64)[data.offset:data.offset + len(data) + 1]
    content = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    keys = ids.to_numpy(zero_copy_only=False)
    start = 0
    while start < len(data):
        end = int(np.searchsorted(borders, borders[start] + STEP_BYTES, side="right")) - 1
        end = min(max(end, start + 1), len(data))
        yield keys[start:end], content[borders[start]:borders[end]], borders[start:end + 1] - borders[start]
        start = end
