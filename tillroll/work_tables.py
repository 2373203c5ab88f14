"""Tables that a job writes for its own later steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import work_dir


class WorkTables:
    """Intermediate tables in a fresh part of the shared folder.

    A written table cuts the plan and survives lost executors. Tables that later ones have
    replaced can be removed; only what this object has written is ever deleted.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def write(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` and return it as read back."""
        frame.write.parquet(f"{self._folder}/{name}")
        self._written.add(name)
        return self._spark.read.schema(frame.schema).parquet(f"{self._folder}/{name}")

    def remove(self, *names: str) -> None:
        """Delete written tables that nothing reads any more."""
        for name in set(names) & self._written:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(name)
