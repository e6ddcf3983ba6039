"""Reports over readings shuffle whole records once, and no row for each point."""

import re

import pytest

from solarmeld.plans import readings, reports


@pytest.mark.parametrize("job", [
    reports.daily_point_summary,
    reports.flatline_points,
    reports.latest_reading_per_device,
    reports.conflicting_duplicates,
    readings.resample_readings,
])
def test_records_are_dealt_out_once(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan.split("Initial Plan")[-1])
    expected = {reports.latest_reading_per_device: 2}.get(job, 1)
    assert len(dealt) == expected
    assert "point_id" not in " ".join(dealt)


def test_wide_columns_keep_every_name_and_number(spark):
    from solarmeld.plans.wide import gather_points, widen

    # Made-up names and values.
    packed = spark.sql("""SELECT 'A' device_ps_key, timestamp_ntz'2025-10-01 08:00' timestamp, date'2025-10-01' reading_date, points
        FROM VALUES (map('p1', '0.1', 'P1', '2')), (map('a.b', '1e999', 'x"y', 'none')) t(points)""")
    wide = widen(gather_points(packed))
    assert wide.columns == ["device_ps_key", "timestamp", "P1", "a.b", "p1", 'x"y']
    assert [tuple(row)[2:] for row in wide.collect()] == [(2.0, float("inf"), 0.1, None)]


@pytest.mark.parametrize("job", [
    readings.resample_readings,
    readings.ingested_records,
    reports.approx_point_quantiles,
])
def test_records_are_dealt_to_more_tasks_when_there_is_more_to_sort(spark, data_dir, monkeypatch, job):
    size = readings.landed.table_bytes(spark, f"{data_dir}/sf0.001", "minute_responses")
    monkeypatch.setattr(readings, "BYTES_A_TASK", size // 6)
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\(.*, ([0-9]+)\), REPARTITION_BY_NUM", plan)[0] in ("7", "8")


def test_devices_are_counted_from_records(spark, data_dir):
    plan = reports.approx_distinct_devices_per_day(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "point_id" not in plan


def test_well_compressed_bodies_are_dealt_by_their_text(spark, scratch):
    # Made up: bodies that are far smaller in the file than as text.
    spark.range(40).selectExpr("id AS response_id", "repeat('x', 1000000) AS body").write.parquet(f"{scratch}/minute_responses.parquet")
    assert readings.landed.table_bytes(spark, scratch, "minute_responses") < readings.BYTES_A_TASK
    assert readings.record_parts(spark, scratch) == 1 + 40_000_000 // readings.TEXT_A_TASK
