"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamweave.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    Cuts the lineage with a copy that outlives lost executors; Parquet keeps it smaller
    than a checkpoint of rows, and later steps read only the columns they use.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkTables:
    """Intermediate tables whose space is given back once a job's result no longer needs them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """As `stored`, until `clear`."""
        path = new_work_dir(self.spark, name)
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Write an empty table over each, which frees its files in any shared storage."""
        for path in self.paths:
            self.spark.createDataFrame([], "empty int").write.mode("overwrite").parquet(path)
        self.paths.clear()
