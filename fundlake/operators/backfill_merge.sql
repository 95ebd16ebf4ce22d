-- Whole history after merging every landed record (landed records win).
WITH clean AS (
    SELECT scheme_code, nav_date, arg_max(nav, row_seq) AS nav, max(row_seq) AS row_seq
    FROM (SELECT regexp_replace(scheme_code, '^([0-9]+)\.0+$', '\1') AS scheme_code, nav_date, nav, row_seq
          FROM nav_history WHERE nav IS NOT NULL)
    GROUP BY scheme_code, nav_date
),
payload_parsed AS (
    SELECT payload_id, scheme_code, from_date, to_date, fetched_at,
           CASE WHEN body IS NOT NULL AND json_valid(body)
                THEN json_extract(body, '$.data.nav_groups[0].historical_records') END AS recs
    FROM history_payloads
),
records AS (
    SELECT payload_id, scheme_code, from_date, to_date, fetched_at,
           CAST(r.i - 1 AS INTEGER) AS record_pos,
           json_extract_string(recs, '$[' || (r.i - 1) || '].date') AS date_text,
           json_extract_string(recs, '$[' || (r.i - 1) || '].nav') AS nav_text
    FROM payload_parsed,
         LATERAL (SELECT unnest(range(1, CAST(json_array_length(recs) AS BIGINT) + 1)) AS i) r
    WHERE recs IS NOT NULL AND json_type(recs) = 'ARRAY'
),
landed AS (
    SELECT payload_id, record_pos, scheme_code, CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS nav_date, CASE WHEN regexp_full_match(nav_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nav_text AS DOUBLE) END AS nav,
           fetched_at, from_date, to_date
    FROM records
    WHERE CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END IS NOT NULL AND CASE WHEN regexp_full_match(nav_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nav_text AS DOUBLE) END IS NOT NULL
)
, winners AS (
    SELECT scheme_code, nav_date, arg_max(nav, (fetched_at, payload_id, record_pos)) AS nav
    FROM landed GROUP BY scheme_code, nav_date
)
SELECT scheme_code, nav_date, nav FROM winners
UNION ALL
SELECT c.scheme_code, c.nav_date, c.nav FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.scheme_code = c.scheme_code AND w.nav_date = c.nav_date)
