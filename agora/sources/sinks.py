"""Write results: Parquet tables and plain-text report lines.

Tables are written once and read back, so a job's result is computed a single
time, its lineage is cut (a lost executor re-reads files instead of re-running
the whole plan) and any report is rendered from the stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return the stored table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_report(df: DataFrame, line: Column, path: str) -> None:
    """Write one text line per row of ``df`` to the new folder ``path``.

    Rows keep the order of ``df``: a sorted frame is range-partitioned, so its
    part files hold consecutive ranges in file-name order.
    """
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def text(col: str | Column) -> Column:
    """A column as report text; null prints as the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))
