"""Write a job's result as a table of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamweave.session import new_work_dir


def write_table(df: DataFrame, name: str, path: str | None = None, partition_by: str | None = None) -> DataFrame:
    """Write `df` as a new Parquet table and read it back.

    The folder is `path`, or a fresh one in the shared folder. Every run writes a new
    table and readers move on to it, so an existing folder is an error and no run
    removes what another wrote. A table read back also joins well: its scan needs a
    plain shuffle, which adaptive execution can split where one key dominates.

    With `partition_by`, each value of that column can be read alone. Its rows are brought
    together first, into as few files as their size allows.
    """
    path = path or new_work_dir(df.sparkSession, name)
    if partition_by:
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
