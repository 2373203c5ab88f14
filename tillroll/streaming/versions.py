"""Tables that a stream replaces with every batch, kept as one folder per batch.

Readers use the newest complete version. A batch that is replayed after a failure replaces its own
version, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def version_name(batch: int) -> str:
    """Folder name of a batch's version; names sort in batch order."""
    return f"batch-{batch:012d}"


class VersionedTable:
    """One such table in ``folder``.

    A version goes once two newer ones are complete, so that readers of the last one can finish.
    Only versions that this object wrote are removed; those of an earlier run stay.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self._spark, self._folder, self._schema = spark, folder.rstrip("/"), schema
        self._written: list[str] = []

    def _file_system(self, path: str) -> tuple:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path

    def newest(self, before: int | None = None) -> DataFrame:
        """The newest complete version, older than batch ``before``; no rows if there is none."""
        files, pattern = self._file_system(f"{self._folder}/batch-*/_SUCCESS")
        names = sorted(found.getPath().getParent().getName() for found in files.globStatus(pattern) or [])
        if before is not None:
            names = [name for name in names if name < version_name(before)]
        if not names:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(f"{self._folder}/{names[-1]}")

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write the version of ``batch``, remove what it supersedes and return it as read back."""
        path = f"{self._folder}/{version_name(batch)}"
        rows.write.mode("overwrite").parquet(path)
        if path not in self._written:
            self._written.append(path)
        while len(self._written) > 2:
            files, old = self._file_system(self._written.pop(0))
            files.delete(old, True)
        return self._spark.read.schema(self._schema).parquet(path)
