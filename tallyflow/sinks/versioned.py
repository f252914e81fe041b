"""Tables that grow by numbered parts: ``<path>/v=0000000001``, ``v=0000000002``...

A job adds its rows as the next part and never overwrites what others read; a
failed run leaves an uncommitted part, which readers and later runs pass over.  Two runs racing for the same number
cannot both succeed: a part's folder is only ever created, never replaced.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

VERSION_PATTERN = re.compile(r"v=(\d+)")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _parts(spark: SparkSession, path: str) -> dict[int, bool]:
    """The number of every part that was begun, and whether it was committed."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return {}
    found = {}
    for status in fs.listStatus(hpath):
        m = VERSION_PATTERN.fullmatch(status.getPath().getName())
        if m and status.isDirectory():
            success = f"{status.getPath().toString()}/_SUCCESS"
            marker, mfs = _fs(spark, success)
            found[int(m.group(1))] = mfs.exists(marker)
    return found


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the committed parts, oldest first."""
    return sorted(number for number, committed in _parts(spark, path).items() if committed)


def version_path(path: str, version: int) -> str:
    """Folder of one part of the table."""
    return f"{path.rstrip('/')}/v={int(version):010d}"


def read_all(spark: SparkSession, path: str) -> DataFrame:
    """The rows of every committed part."""
    return spark.read.parquet(*[version_path(path, v) for v in versions(spark, path)])


def write_next(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next part and return that part as written."""
    target = version_path(path, max(_parts(spark, path), default=0) + 1)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
