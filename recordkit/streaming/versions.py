"""Table versions written by a streaming job, one per micro-batch.

A version is a list of key ranges with the folder that holds each.  Batch N
reads the version committed by the latest earlier batch and writes only the
ranges in which it changed a row; the new list takes the others over.  Then it
writes its outcome rows and finally a one-row commit mark, each to a fresh
folder.  The mark names the folders of that batch, so readers
see only complete batches.  A batch that is retried after a failure writes
new folders and a new mark; both marks describe the same input and hold the
same rows, and readers take one mark per batch, so no outcome is counted
twice and nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from recordkit.schemas import PROFILE_KEY

MARK_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("high_water", LongType(), False),
        StructField("ranges_path", StringType(), False),
        StructField("outcomes_path", StringType(), True),
    ]
)


RANGES_SCHEMA = "key_range bigint, folder string"
#: How many tasks may share the writing of one key range.
WRITERS_PER_RANGE = 16


class VersionedTable:
    """Versions of a table with a numeric ``key``, in ranges of ``range_keys`` keys.

    The list of ranges passes through Spark's driver, so choose ranges wide
    enough for some thousands of them at most.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = PROFILE_KEY, range_keys: int = 1 << 20):
        self.spark = spark
        self.root = root
        self.key = key
        self.range_keys = range_keys

    def _marks(self) -> DataFrame | None:
        try:
            marks = self.spark.read.schema(MARK_SCHEMA).option("recursiveFileLookup", "true").parquet(
                os.path.join(self.root, "marks")
            )
            # One mark per batch, even if a retried batch committed twice.
            return marks.groupBy("batch_id").agg(
                F.max(F.struct("ranges_path", "high_water", "outcomes_path")).alias("m")
            ).select("batch_id", "m.*")
        except AnalysisException:
            return None

    def latest_before(self, batch_id: int | None = None):
        """The newest committed mark (optionally of a batch before ``batch_id``), or None."""
        marks = self._marks()
        if marks is None:
            return None
        if batch_id is not None:
            marks = marks.filter(F.col("batch_id") < F.lit(batch_id))
        return marks.orderBy(F.col("batch_id").desc()).limit(1).first()

    def _ranges(self, mark) -> dict[int, str]:
        """The folder of each key range of a version, in order."""
        return dict(sorted(map(tuple, self.spark.read.schema(RANGES_SCHEMA).parquet(mark["ranges_path"]).collect())))

    def commit(
        self, batch_id: int, table: DataFrame, outcomes: DataFrame | None, high_water: int, changed: DataFrame | None = None
    ) -> None:
        """Make ``table`` the version of a batch.

        ``changed`` has the keys of all rows that differ from the latest earlier
        version, removed ones included; without it, or without an earlier
        version, all ranges are written.
        """
        attempt = uuid.uuid4().hex
        in_range = F.floor(F.col(self.key) / F.lit(self.range_keys)).cast("long").alias("key_range")
        last = self.latest_before(batch_id) if changed is not None else None
        ranges = {}
        if last is not None:
            touched = sorted(r[0] for r in changed.select(in_range).distinct().collect())
            ranges = {r: folder for r, folder in self._ranges(last).items() if r not in set(touched)}
            # Bounds on the key itself let Parquet skip the files of other ranges.
            within = [F.col(self.key).between(r * self.range_keys, (r + 1) * self.range_keys - 1) for r in touched]
            table = table.filter(reduce(Column.__or__, within, F.lit(False)))
        folder = os.path.join(self.root, "tables", f"batch={batch_id}", attempt)
        writer = F.pmod(F.xxhash64(self.key), F.lit(WRITERS_PER_RANGE))
        table.select("*", in_range).repartition("key_range", writer).write.partitionBy("key_range").parquet(folder)
        if last is None or touched:
            written = self.spark.read.schema(table.schema.add("key_range", "long")).parquet(folder).select("key_range").distinct()
            ranges |= {r[0]: os.path.join(folder, f"key_range={r[0]}") for r in written.collect()}
        ranges_path = os.path.join(self.root, "ranges", f"batch={batch_id}", attempt)
        self.spark.createDataFrame(list(ranges.items()), RANGES_SCHEMA).coalesce(1).write.parquet(ranges_path)
        outcomes_path = None
        if outcomes is not None:
            outcomes_path = os.path.join(self.root, "outcomes", f"batch={batch_id}", attempt)
            outcomes.write.parquet(outcomes_path)
        mark = self.spark.createDataFrame([(batch_id, high_water, ranges_path, outcomes_path)], MARK_SCHEMA)
        mark.coalesce(1).write.parquet(os.path.join(self.root, "marks", f"batch={batch_id}", attempt))

    def table_of(self, mark, schema) -> DataFrame:
        """The table as a committed batch left it."""
        folders = list(self._ranges(mark).values())
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def table(self, schema) -> DataFrame | None:
        last = self.latest_before()
        return None if last is None else self.table_of(last, schema)

    def outcomes(self, schema) -> DataFrame | None:
        marks = self._marks()
        if marks is None:
            return None
        paths = [r["outcomes_path"] for r in marks.filter(F.col("outcomes_path").isNotNull()).collect()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else None
