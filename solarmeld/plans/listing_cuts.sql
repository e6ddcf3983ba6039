-- Accepted pages and stop reason of every listing of {pages} keyed by ({listing}).
WITH p AS (
    SELECT {listing}, response_id, page, page_size,
           CASE WHEN error IS NULL AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                THEN body END AS doc
    FROM {pages}
), f AS (
    SELECT *,
           doc IS NULL OR coalesce(json_extract_string(doc, '$.result_code'), '') <> '1' AS failed,
           CASE WHEN json_exists(doc, '$.result_data.pageList') THEN json_extract(doc, '$.result_data.pageList')
                ELSE json_extract(doc, '$.pageList') END AS objs,
           CASE WHEN json_exists(doc, '$.result_data.rowCount') THEN json_extract_string(doc, '$.result_data.rowCount')
                ELSE json_extract_string(doc, '$.rowCount') END AS rc_text
    FROM p
), g AS (
    SELECT *,
           CASE WHEN NOT failed AND json_type(objs) = 'ARRAY' THEN json_array_length(objs) ELSE 0 END AS n,
           CASE WHEN NOT failed AND regexp_full_match(rc_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(TRY_CAST(rc_text AS DOUBLE) AS BIGINT) END AS rc
    FROM f
), w AS (
    SELECT *,
           sum(n) OVER (PARTITION BY {listing} ORDER BY page, response_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM g
), s AS (
    SELECT *,
           CASE WHEN failed THEN 'failed_page' WHEN n = 0 THEN 'empty_page' END AS before_stop,
           CASE WHEN n < page_size THEN 'short_page' WHEN running = rc THEN 'count_reached' END AS after_stop
    FROM w
), e AS (
    SELECT *,
           coalesce(max(CASE WHEN before_stop IS NOT NULL OR after_stop IS NOT NULL THEN 1 ELSE 0 END)
                    OVER (PARTITION BY {listing} ORDER BY page, response_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ended
    FROM s
)
SELECT {listing},
       sum(CASE WHEN ended = 0 AND before_stop IS NULL THEN 1 ELSE 0 END)::INTEGER AS pages_accepted,
       sum(CASE WHEN ended = 0 AND before_stop IS NULL THEN n ELSE 0 END)::BIGINT AS objects_accepted,
       arg_min(rc, page) AS row_count,
       coalesce(arg_min(CASE WHEN ended = 0 THEN coalesce(before_stop, after_stop) END,
                        CASE WHEN ended = 0 AND coalesce(before_stop, after_stop) IS NOT NULL THEN page END),
                'no_more_pages') AS stop_reason
FROM e
GROUP BY {listing}
