"""Questions about stored paths, answered by their own file system (any that Hadoop supports)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def written(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` has ended, which Spark marks with a ``_SUCCESS`` file."""
    return path_exists(spark, f"{path}/_SUCCESS")
