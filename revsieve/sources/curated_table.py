"""The stored table of curated reviews: one row per review id, kept current file by file.

A table's folder holds three tables:

* ``versions``: the best row of each review in each merged file, a partition per file;
* ``current``: the winning version of each review id, in partitions by a hash of
  the id, so that a merge rewrites only those it touches and readers just read;
* ``retracted``: files taken back out, which later merges leave out.

The winner depends on the files alone, so merging them in another order, late or
again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType, TimestampType

from revsieve.operators.curate import CURATED_COLUMNS, file_versions, newest_versions
from revsieve.sources.folders import replace_partitions
from revsieve.sources.workspace import new_run_folder

BUCKETS = 64
_TYPES = {"suspicious_review": BooleanType(), "file_modified": TimestampType()}
VERSION_SCHEMA = StructType([StructField(c, _TYPES.get(c, StringType())) for c in [*CURATED_COLUMNS, "file_modified"]])
CURRENT_SCHEMA = StructType([*VERSION_SCHEMA, StructField("bucket", IntegerType())])
RETRACTED_SCHEMA = StructType([StructField("export_file", StringType())])


class CuratedTable:
    """A curated table in a folder; the folder may be new."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark, self.folder, self.buckets = spark, folder, buckets

    def _read(self, name: str, schema: StructType) -> DataFrame:
        path = f"{self.folder}/{name}"
        to_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        if not to_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(to_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def versions(self) -> DataFrame:
        """The best row of each review in each merged file, with the file's modification time."""
        return self._read("versions", VERSION_SCHEMA)

    def _current(self) -> DataFrame:
        return self._read("current", CURRENT_SCHEMA)

    def reviews(self) -> DataFrame:
        """The table: one row per review id."""
        return self._current().select(*CURATED_COLUMNS)

    def newest_file(self) -> str | None:
        """The newest file (then greatest path) that the table names."""
        newest = self._current().agg(F.max(F.struct("file_modified", "export_file")).alias("f")).first()["f"]
        return newest and newest["export_file"]

    def _retracted(self) -> DataFrame:
        return self._read("retracted", RETRACTED_SCHEMA)

    def merge(self, labelled: DataFrame, files: list[str]) -> None:
        """Merge the labelled rows of these files; what was merged of them before is replaced.

        A file without rows is merged as an empty one. Retracted files are left out.
        """
        out = {r["export_file"] for r in self._retracted().where(F.col("export_file").isin(files)).collect()}
        files = [f for f in files if f not in out]
        rows = file_versions(labelled.where(F.col("export_file").isin(files)))
        self._replace(files, rows)

    def retract(self, export_file: str) -> None:
        """Take a file back out, as if it had never been merged, and leave it out of later merges."""
        if self._retracted().where(F.col("export_file") == export_file).isEmpty():
            named = self.spark.createDataFrame([(export_file,)], RETRACTED_SCHEMA)
            named.write.mode("append").parquet(f"{self.folder}/retracted")
        self._replace([export_file], None)

    def _replace(self, files: list[str], rows: DataFrame | None) -> None:
        """Give files new versions and bring the reviews that this touches up to date."""
        if not files:
            return
        write = None
        if rows is not None:
            by_file = rows.select(*VERSION_SCHEMA.names).hint("rebalance", "export_file").write.partitionBy("export_file")
            write = by_file.parquet
        replace_partitions(self.spark, f"{self.folder}/versions", "export_file", files, write)
        bucket = F.pmod(F.xxhash64("review_id"), F.lit(self.buckets)).cast("int")
        merged = F.col("export_file").isin(files)
        new, current = self.versions().where(merged), self._current()
        # Reviews that one of the files had won may go back to a version of any other file.
        # Stored, since Spark then knows how few they are and doesn't shuffle all versions to find theirs.
        path = new_run_folder(self.spark, "lost-reviews")
        current.where(merged).select("review_id", "bucket").write.parquet(path)
        lost = self.spark.read.schema("review_id string, bucket int").parquet(path)
        touched = new.select(bucket.alias("bucket")).union(lost.select("bucket")).distinct()
        buckets = sorted(r["bucket"] for r in touched.collect())
        if not buckets:
            return
        rivals = current.where(F.col("bucket").isin(buckets) & ~merged).select(*VERSION_SCHEMA.names)
        if not lost.isEmpty():
            rivals = rivals.unionByName(self.versions().where(~merged).join(lost, "review_id", "left_semi"))
        best = newest_versions(rivals.unionByName(new), keep=["file_modified"]).withColumn("bucket", bucket)
        by_bucket = best.hint("rebalance", "bucket").write.partitionBy("bucket")
        replace_partitions(self.spark, f"{self.folder}/current", "bucket", [str(b) for b in buckets], by_bucket.parquet)
