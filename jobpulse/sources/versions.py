"""Tables that change as a whole: every write is a new version, and the newest complete one is current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobpulse.session import committed


class VersionedTable:
    """A table kept as whole versions ``folder/v=<number>``.

    A write that fails leaves no ``_SUCCESS`` marker, so the version before it stays current.
    Streaming batch ``b`` reads the newest version below ``b`` and writes version ``b``; a replayed
    batch then rewrites the same version from the same input and is never applied twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.folder}/v={version}"

    def latest(self, below: int | None = None) -> int | None:
        """The newest complete version, or the newest one below a number: one listing, then a look at
        the newest folders only."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return None
        names = (status.getPath().getName() for status in fs.listStatus(path))
        found = sorted((int(name[2:]) for name in names if name.startswith("v=")), reverse=True)
        return next((v for v in found if (below is None or v < below) and committed(self.spark, self.path(v))),
                    None)

    def read(self, version: int | None, schema: str) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(version))

    def read_latest(self, schema: str) -> DataFrame:
        return self.read(self.latest(), schema)

    def write(self, df: DataFrame, version: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(version))
        return self.spark.read.schema(df.schema).parquet(self.path(version))

    def replace(self, df: DataFrame) -> DataFrame:
        """Writes ``df`` as the next version and reads it back."""
        last = self.latest()
        return self.write(df, 0 if last is None else last + 1)
