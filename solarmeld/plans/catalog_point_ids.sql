-- Point ids yielded by every catalog point spec, with their positions.
WITH specs AS (
    SELECT device_class,
           unnest(generate_series(0, len(point_specs) - 1))::INTEGER AS spec_pos,
           unnest(point_specs) AS spec
    FROM point_catalog
), parsed AS (
    SELECT device_class, spec_pos, spec, left(spec, 1) AS prefix,
           string_split(substr(spec, 2), '-') AS parts
    FROM specs
), bounds AS (
    SELECT *, parts[1] AS lo_text,
           CASE WHEN starts_with(parts[2], prefix) THEN substr(parts[2], 2) ELSE parts[2] END AS hi_text
    FROM parsed
), kinds AS (
    SELECT *, contains(spec, '-') AND len(parts) = 2
              AND regexp_full_match(lo_text, '[0-9]+') AND regexp_full_match(hi_text, '[0-9]+') AS is_range
    FROM bounds
)
SELECT device_class, spec_pos, 0 AS point_pos, spec AS point_id
FROM kinds WHERE NOT coalesce(is_range, false)
UNION ALL
SELECT device_class, spec_pos, (n - lo_text::BIGINT)::INTEGER AS point_pos, prefix || n::VARCHAR AS point_id
FROM (SELECT *, unnest(generate_series(lo_text::BIGINT, hi_text::BIGINT)) AS n
      FROM kinds WHERE is_range)
