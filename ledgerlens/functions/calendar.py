"""Calendar helpers: month numbers from English month names.

The calendar table stores month names, full ('February') and short ('Feb').
Spark's ``MMM`` pattern rejects full names and ``MMMM`` rejects short ones,
so the first three letters are parsed, which serves both.  Parse on the
calendar table (a few thousand rows), never per order line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_number_from_name(name: str | Column) -> Column:
    """1 to 12 for an English month name, full or three-letter."""
    c = F.col(name) if isinstance(name, str) else name
    return F.month(F.to_date(F.concat(F.substring(c, 1, 3), F.lit(" 1 2000")), "MMM d yyyy"))
