"""Ranking within groups, ties kept.

Ranks are SQL ``RANK``: 1 + the number of rows in the group with a strictly
greater measure, with a null measure ranking above every number.  Filtering
``rank <= n`` right after the window lets Spark insert a ``WindowGroupLimit``
before the shuffle, so each task forwards only its own top rows per group
and a huge group never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, partition_by: list[str], measure: str, name: str = "rank") -> DataFrame:
    """Add a descending rank of ``measure`` within ``partition_by``.

    With no partition columns the window spans the whole input; use that only
    on small aggregated results, since it runs in one task.
    """
    order = F.col(measure).desc_nulls_first()
    window = Window.partitionBy(*partition_by).orderBy(order) if partition_by else Window.orderBy(order)
    return df.withColumn(name, F.rank().over(window))


def top_per_group(df: DataFrame, group: list[str], measure: str, n: int = 1, name: str = "rank") -> DataFrame:
    """Rows ranked ``n`` or better by ``measure`` in each group; ties kept."""
    return with_rank(df, group, measure, name).where(F.col(name) <= n)
