"""Read landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from solarmeld import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table under ``root``, read as Parquet with its schema.

    Column pruning and filter pushdown reach the Parquet scan, so callers
    should select only what they use.

    Bodies may repeat a field name, which counts as valid JSON; the session is
    set to accept that, and the last value is kept.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.schema(schemas.LANDED[name]).parquet(table_path(root, name))


def table_bytes(spark: SparkSession, root: str, name: str) -> int:
    """Size of a landed table's files, as they are compressed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getContentSummary(path).getLength()


def landed_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
                  schema: StructType | None = None) -> DataFrame:
    """A landed table as a stream, whether it is one file or a folder of files.

    A ``root`` without ``<name>.parquet`` is itself the folder of files.
    """
    reader = spark.readStream.schema(schema or schemas.LANDED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return reader.parquet(root)
    if files.getFileStatus(path).isDirectory():
        return reader.parquet(table_path(root, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def minute_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "minute_responses")


def station_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "station_pages")


def device_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "device_pages")


def harvest_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "harvest_runs")


def point_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "point_catalog")
