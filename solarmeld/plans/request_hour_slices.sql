-- Closed one-hour request windows of every 7-day batch of every accepted fetch run.
WITH batches AS ({date_batches}), slices AS (
    SELECT run_id, batch_start,
           unnest(generate_series(batch_start::TIMESTAMP, batch_end::TIMESTAMP + INTERVAL 23 HOUR,
                                  INTERVAL 1 HOUR)) AS slice_start,
           batch_end::TIMESTAMP + INTERVAL 86399 SECOND AS window_end
    FROM batches
)
SELECT run_id, batch_start, slice_start,
       least(slice_start + INTERVAL 3599 SECOND, window_end) AS slice_end
FROM slices
