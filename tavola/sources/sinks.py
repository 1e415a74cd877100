"""Writing tables.

Jobs never overwrite or delete an existing folder. A cleaned table goes to a
new folder. A table that is *replaced* on every load (the stored ratings)
keeps one sub-folder per load, ``version=<stamp>``; readers take the newest
complete one, so a failed load leaves the previous version in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet to a folder that must not exist yet; return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, root: str) -> str:
    """Store ``df`` as the newest version of the table at ``root``; return its folder."""
    stamp = f"{time.time_ns():020d}"
    path = f"{root.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Read the newest complete version written by :func:`replace_table`.

    A version is complete once its writer has left a ``_SUCCESS`` file.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/version=*/_SUCCESS")
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder)
    versions = sorted(status.getPath().getParent().toString() for status in found or [])
    if not versions:
        raise FileNotFoundError(f"no stored version under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(versions[-1])
