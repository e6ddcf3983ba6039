"""The wide readings view and its database upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarmeld.functions.jsonfields import number_from_text
from solarmeld.plans import readings as PR
from solarmeld.plans.tables import merge_into_database
from solarmeld.session import new_work_dir


def gather_points(packed: DataFrame) -> DataFrame:
    """One row per (device, timestamp), with one map from point to number.

    Each point stands in one record of its device and time only.
    """
    numbers = F.map_entries(F.transform_values("points", lambda k, v: number_from_text(v)))
    return packed.groupBy("device_ps_key", "reading_date", "timestamp").agg(
        F.map_from_entries(F.flatten(F.collect_list(numbers))).alias("points")).drop("reading_date")


def widen(gathered: DataFrame) -> DataFrame:
    """One DOUBLE column per point id, for each (device, timestamp).

    The distinct point ids (a catalog-sized list) are read first so that the
    column list is fixed; a timestamp without points still gets a row, with
    every point column NULL.

    Point ids are case-sensitive.  Writing a table that has both ``p1`` and
    ``P1`` needs a session with ``spark.sql.caseSensitive`` set to true.
    """
    ids = sorted(r[0] for r in gathered.select(F.explode(F.map_keys("points"))).distinct().collect())
    if not ids:
        return gathered.select("device_ps_key", "timestamp")
    # Read as JSON, a map fills all columns in one pass and not in a search for each.
    columns = T.StructType([T.StructField(i, T.DoubleType()) for i in ids])
    return gathered.select("device_ps_key", "timestamp", F.inline(F.array(F.from_json(F.to_json("points"), columns))))


def readings_wide(spark: SparkSession, root: str) -> DataFrame:
    """Wide view of the ingested readings table.

    Its rows are written once with their points in a map, as the point ids are
    read before the rest.
    """
    rows, path = gather_points(PR.ingested_records(spark, root)), new_work_dir(spark, "gathered-readings")
    rows.write.mode("overwrite").parquet(path)
    return widen(spark.read.schema(rows.schema).parquet(path))


def upsert_readings_database(spark: SparkSession, root: str, url: str | None = None,
                             table: str = "readings_wide", properties: dict | None = None) -> DataFrame:
    """Merge the wide readings into a relational table keyed by device and
    timestamp, through a staging table and one MERGE statement.

    Returns the rows that are staged.  The database write runs only when a
    JDBC ``url`` is given.
    """
    wide = readings_wide(spark, root)
    if url:
        merge_into_database(wide, url, table, ["device_ps_key", "timestamp"], properties)
    return wide
