"""Read the input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from timecover.schema import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table; the declared schema is passed, never inferred."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_text_folders(spark: SparkSession, folder: str, keys: str, whole_files: bool = False) -> DataFrame:
    """Text files in ``key=value`` folders: ``value`` and the ``keys`` (``"name type, ..."``) as their declared types.

    Declared types keep a key such as ``007`` as it is written.  A folder that
    is missing, or in which no key folder was written, gives no rows.
    ``whole_files`` reads each file as one row.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(folder, keys.split()[0] + "=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    if not found:
        return spark.createDataFrame([], "value string, " + keys)
    return spark.read.schema("value string, " + keys).option("basePath", folder).text(folder, wholetext=whole_files)


def spread_partitions(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread rows over all task slots when the scan yields fewer partitions.

    A small table stored as one Parquet row group is read by a single task;
    before heavy per-row parsing, spreading it lets every core work.  A large
    table already splits into many partitions and is returned unchanged, so
    this never adds a shuffle at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots, key)
    return df
