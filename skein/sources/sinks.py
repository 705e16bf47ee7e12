"""Text sinks: tab-separated lines, tuple lines and printed report lines.

Values are written as they are: nothing is quoted or escaped, and a null
field is written as the empty string.  Writers refuse an existing output
folder unless told otherwise, so a finished result is never overwritten by
accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tab_lines(df: DataFrame, cols: list[str]) -> DataFrame:
    """One ``value`` per row: ``cols`` as text joined by tabs, nulls as empty fields."""
    return df.select(F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]).alias("value"))


def write_tsv(df: DataFrame, cols: list[str], path: str, order_by: list[str] | None = None,
              mode: str = "errorifexists") -> None:
    """Write ``cols`` tab-separated under ``path``.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files read in name order give the lines in that order (UTF-8 byte order
    for strings).
    """
    if order_by:
        df = df.orderBy(*order_by)
    tab_lines(df, cols).write.mode(mode).text(path)


def write_lines(df: DataFrame, col: str, path: str, mode: str = "errorifexists") -> None:
    """Write one text column as lines under ``path``."""
    df.select(F.col(col).cast("string").alias("value")).write.mode(mode).text(path)


def print_lines(df: DataFrame, col: str) -> None:
    """Print every value of ``col`` from the tasks that hold it (to the executors' standard output)."""

    def emit(rows):
        for row in rows:
            print(row[0])

    df.select(col).foreachPartition(emit)
