"""Streaming load of minute responses into the readings table.

Each micro-batch is merged with ``foreachBatch`` into the date-partitioned
readings table (newest version per key wins), so the table always equals a
batch merge of everything seen.  No watermark is used: the table itself is
the state, and a correction of any age must still replace an older value.
The checkpoint records which files were processed; a batch replayed after a
restart merges the same rows again and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarmeld import schemas
from solarmeld.operators import responses as R
from solarmeld.operators.runs import FETCH_ACTIONS, fetch_windows
from solarmeld.plans.loads import readings_table
from solarmeld.session import new_work_dir
from solarmeld.sources import landed


def response_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses as a stream (see ``landed_stream``)."""
    return landed.landed_stream(spark, source, "minute_responses", max_files_per_trigger)


def ingest_batch(spark: SparkSession, batch: DataFrame, runs: DataFrame, warehouse: str,
                 epoch_id: int) -> list:
    """Merge one micro-batch of responses and its reject facts.

    Responses of runs that the run log does not list yet wait in the
    warehouse and are tried again with the next batch.
    """
    from solarmeld.plans.tables import read_table
    waiting = read_table(spark, f"{warehouse}/waiting/{epoch_id - 1}", schemas.MINUTE_RESPONSES)
    batch = batch.unionByName(waiting)
    (batch.join(runs.select("run_id"), "run_id", "left_anti").select(*batch.columns)
     .write.mode("overwrite").parquet(f"{warehouse}/waiting/{epoch_id}"))
    from solarmeld.plans.loads import load_responses
    windows = fetch_windows(runs).filter(F.col("action").isin(*FETCH_ACTIONS))
    return load_responses(spark, batch, windows, warehouse, run_reports=False)


def store_reject_facts(spark: SparkSession, batch: DataFrame, warehouse: str) -> None:
    """Keyed merge of response statuses and record rejects of a batch.

    Both stores are keyed, so a replayed batch or a repeated landing merges
    into the same rows.  Rejects are derived from them by ``rejects_view``,
    which needs every attempt of a request, possibly from other batches.
    """
    from solarmeld.plans.loads import merge_reject_facts
    statuses = R.response_statuses(batch)
    ents = R.entries(R.route(batch.dropDuplicates(["response_id"])))
    bad = R.record_rejects(ents, R.records(ents))
    merge_reject_facts(spark, statuses, bad, warehouse)


def rejects_view(spark: SparkSession, warehouse: str) -> DataFrame:
    """All rejects seen so far: failed responses (not counting an expired
    token that was retried) and bad device entries and records."""
    from solarmeld.plans.tables import read_table
    statuses = read_table(spark, f"{warehouse}/response_status", schemas.RESPONSE_STATUS)
    records = read_table(spark, f"{warehouse}/record_rejects", schemas.REJECTS)
    return R.response_rejects(statuses).unionByName(records.select(*schemas.REJECTS.fieldNames()))


def start_ingest(spark: SparkSession, stream: DataFrame, runs_loader, warehouse: str,
                 checkpoint: str, available_now: bool = True):
    """Start the streaming load; ``runs_loader()`` returns the current runs table."""
    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        ingest_batch(spark, batch, runs_loader(), warehouse, epoch_id)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def incremental_ingest(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Stream every landed response of ``root`` into a readings table and
    return the table once all available input has been processed."""
    warehouse = warehouse or new_work_dir(spark, "ingest")
    query = start_ingest(spark, response_stream(spark, root),
                         lambda: landed.harvest_runs(spark, root),
                         warehouse, f"{warehouse}/_checkpoint")
    query.awaitTermination()
    return readings_table(spark, warehouse)
