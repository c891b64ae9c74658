"""Writers for model outputs: backtest, forecast and training-log tables.

Outputs keyed by series are written one folder per series
(``container_type=../direction=..``), so a reader of one series touches only
its folder.  Each series' rows go to one task before writing, which keeps
one file per series folder; these tables hold a few rows per series week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SERIES = ("container_type", "direction")


def write_by_series(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a series-keyed table partitioned by series."""
    df.repartition(*SERIES).write.mode(mode).partitionBy(*SERIES).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table that is not keyed by series (for example a training log)."""
    df.write.mode(mode).parquet(path)
