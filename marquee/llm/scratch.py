"""Tables that an operator writes for itself on the way to its result."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from marquee.session import job_dir


class Scratch:
    """Saved tables of one run in the shared folder, removed as soon as nothing reads them.

    A saved table cuts the lineage. It may go once all that was made of it is
    saved too: a lost executor then never needs it again.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.path = spark, job_dir(spark, job)
        self.saved: set[str] = set()

    def save(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` and return them as read back."""
        rows.write.parquet(f"{self.path}/{name}")
        self.saved.add(name)
        return self.spark.read.parquet(f"{self.path}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables that this object saved, and the shuffle files of finished work.

        Spark removes shuffle files when the driver collects the plans that
        made them. A driver with little garbage may take long to do so, and asks for it here.
        """
        for name in names:
            self.saved.remove(name)
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        gc.collect()
        self.spark._jvm.System.gc()
