"""Period matrices: one summed column per listed period.

Written as conditional sums in a single aggregation rather than ``pivot``,
which would add a second shuffle.  A row exists for every row key with data
in any period, listed or not; a cell without data is null, not zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_matrix(
    df: DataFrame,
    rows: list[str],
    period: str,
    periods: list[int],
    measure: str,
    prefix: str = "y",
    cell_type=None,
) -> DataFrame:
    cells = []
    for p in periods:
        cell = F.sum(F.when(F.col(period) == F.lit(p), F.col(measure)))
        if cell_type is not None:
            cell = cell.cast(cell_type)
        cells.append(cell.alias(f"{prefix}{p}"))
    return df.groupBy(*rows).agg(*cells)
