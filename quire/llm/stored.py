"""Intermediate tables kept in the shared folder.

Expensive or iterative steps write their rows once as Parquet in the folder
named by ``spark.checkpoint.dir`` and go on from there, so a lost executor
costs the re-run of a few tasks, never of the whole lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quire.sources.workspace import new_run_dir, write_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back."""
    return write_table(df, new_run_dir(df.sparkSession, name))
