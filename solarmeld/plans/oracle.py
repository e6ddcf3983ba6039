"""Check SQL (DuckDB dialect) for jobs whose result SQL can state.

Each statement reads views named like the landed tables.  They are kept as
``.sql`` files beside the jobs and used to test the Spark plans.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def sql_text(name: str, **fill: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql")) as fh:
        text = fh.read()
    for key, value in fill.items():
        text = text.replace("{" + key + "}", value)
    return text


def statements() -> dict[str, str]:
    """Query name -> check SQL."""
    records = sql_text("accepted_records")
    points = sql_text("record_points", accepted_records=records)
    windows = sql_text("fetch_windows")
    batches = sql_text("fetch_date_batches", fetch_windows=windows)

    def stored(*actions: str) -> str:
        return sql_text("stored_readings", fetch_windows=windows, record_points=points,
                        actions=", ".join(f"'{a}'" for a in actions))

    ingested = stored("fetch_historical", "fetch_yesterday")
    newest = sql_text("newest_readings", record_points=points)
    values = sql_text("point_values", record_points=points)
    return {
        "route_responses": sql_text("response_statuses"),
        "token_retry_audit": sql_text("token_retry_audit"),
        "parse_reading_time": sql_text("record_stamps", accepted_records=records),
        "validate_records": sql_text("record_rejects", accepted_records=records),
        "explode_points": points,
        "parse_point_values": values,
        "latest_per_key": newest,
        "filter_date_range": sql_text("readings_between_dates", newest_readings=newest,
                                      start_date="2025-10-01", end_date="2025-10-31"),
        "filter_yesterday": sql_text("readings_of_previous_day", newest_readings=newest,
                                     as_of="2025-10-22 01:00:00+00:00"),
        "resample_readings": sql_text("resampled_readings", newest_readings=newest, minutes="5"),
        "value_text_anomalies": sql_text("non_numeric_values", point_values=values),
        "touched_dates": sql_text("run_touched_dates", fetch_windows=windows, record_points=points),
        "latest_reading_per_device": sql_text("latest_device_readings", stored_readings=ingested),
        "reading_gaps": sql_text("reading_gaps", stored_readings=ingested),
        "flatline_points": sql_text("flatline_points", stored_readings=ingested, min_samples="12"),
        "reporting_periods": sql_text("reporting_periods", stored_readings=ingested),
        "dst_collisions": sql_text("repeated_wall_clock_times", record_points=points),
        "unrequested_points": sql_text("unrequested_points", record_points=points),
        "late_arrivals": sql_text("late_arrivals", record_points=points, late_days="2"),
        "conflicting_duplicates": sql_text("conflicting_duplicates", record_points=points),
        "request_key_mismatch": sql_text("request_key_mismatch"),
        "reject_rate_by_station": sql_text(
            "station_reject_rates", token_retry_audit=sql_text("token_retry_audit"),
            record_rejects=sql_text("record_rejects", accepted_records=records),
            accepted_records=records),
        "backfill_readings": stored("fetch_historical"),
        "load_previous_day": stored("fetch_yesterday"),
        "incremental_ingest": ingested,
        "daily_point_summary": sql_text("daily_point_summary", stored_readings=ingested),
        "reading_completeness": sql_text("reading_completeness", stored_readings=ingested),
        "validate_harvest_runs": sql_text("harvest_run_dates"),
        "resolve_type_code": sql_text("type_code_classes"),
        "date_batches": batches,
        "hour_slices": sql_text("request_hour_slices", date_batches=batches),
        "expand_point_ranges": sql_text("catalog_point_ids"),
        "catalog_points": sql_text("catalog_point_lists", point_ids=sql_text("catalog_point_ids")),
        "chunk_points": sql_text("catalog_point_chunks", point_ids=sql_text("catalog_point_ids"),
                                 max_points="50"),
        "cut_pages_stations": sql_text("listing_cuts", pages="station_pages", listing="run_id"),
        "cut_pages_devices": sql_text("listing_cuts", pages="device_pages", listing="run_id, ps_id"),
    }
