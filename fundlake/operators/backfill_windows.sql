-- History requests for the day's fetch routes, windows of at most 1,819 days.
WITH clean AS (
    SELECT scheme_code, nav_date, arg_max(nav, row_seq) AS nav, max(row_seq) AS row_seq
    FROM (SELECT regexp_replace(scheme_code, '^([0-9]+)\.0+$', '\1') AS scheme_code, nav_date, nav, row_seq
          FROM nav_history WHERE nav IS NOT NULL)
    GROUP BY scheme_code, nav_date
),
parts AS (
    SELECT feed_date, line_no, string_split(regexp_replace(line, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ';') AS f FROM nav_feed_lines
),
feed AS (
    SELECT feed_date, line_no, f[1] AS scheme_code, CASE WHEN f[2] IN ('', '-') THEN NULL ELSE f[2] END AS isin_payout,
           CASE WHEN f[3] IN ('', '-') THEN NULL ELSE f[3] END AS isin_reinvest, f[4] AS scheme_name, f[5] AS nav_text, f[6] AS date_text
    FROM parts WHERE len(f) >= 6 AND regexp_full_match(f[1], '[0-9]+')
),
day_feed AS (
    SELECT * FROM feed WHERE feed_date = (SELECT max(feed_date) FROM nav_feed_lines)
),
valid AS (
    SELECT feed_date, scheme_code, line_no, CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(date_text, '%d-%b-%Y') AS DATE) END AS quote_date, CASE WHEN regexp_full_match(nav_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(nav_text AS DOUBLE) END AS nav
    FROM feed
),
quotes_by_day AS (
    SELECT feed_date, scheme_code, arg_max(quote_date, line_no) AS quote_date, arg_max(nav, line_no) AS nav
    FROM valid WHERE quote_date IS NOT NULL AND nav IS NOT NULL
    GROUP BY feed_date, scheme_code
),
quotes AS (
    SELECT scheme_code, quote_date, nav FROM quotes_by_day
    WHERE feed_date = (SELECT max(feed_date) FROM nav_feed_lines)
),
pairs AS (
    SELECT line_no, scheme_code, isin_payout AS isin FROM day_feed WHERE isin_payout IS NOT NULL
    UNION ALL
    SELECT line_no, scheme_code, isin_reinvest AS isin FROM day_feed WHERE isin_reinvest IS NOT NULL
),
code_map AS (
    SELECT isin, arg_max(scheme_code, line_no) AS scheme_code FROM pairs GROUP BY isin
),
master AS (
    SELECT isin,
           CASE WHEN scheme_code IS NULL OR regexp_replace(scheme_code, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' OR scheme_code IN ('nan', 'None')
                THEN NULL ELSE regexp_replace(scheme_code, '^([0-9]+)\.0+$', '\1') END AS scheme_code,
           scheme_name
    FROM scheme_master
),
filled AS (
    SELECT m.isin, coalesce(m.scheme_code, c.scheme_code) AS scheme_code, m.scheme_name
    FROM master m LEFT JOIN code_map c ON m.isin = c.isin
),
last AS (SELECT scheme_code, max(nav_date) AS last_date FROM clean GROUP BY scheme_code),
run AS (SELECT max(feed_date) AS run_date FROM nav_feed_lines),
codes AS (SELECT DISTINCT scheme_code FROM filled WHERE scheme_code IS NOT NULL),
r0 AS (
    SELECT c.scheme_code, l.last_date, q.quote_date, CAST(q.quote_date - l.last_date AS INTEGER) AS gap, run.run_date
    FROM codes c LEFT JOIN last l ON c.scheme_code = l.scheme_code
    LEFT JOIN quotes q ON c.scheme_code = q.scheme_code, run
),
routes AS (
    SELECT scheme_code, last_date, quote_date, gap,
           CASE WHEN last_date IS NULL THEN 'full'
                WHEN gap BETWEEN 1 AND 4 THEN 'append'
                WHEN last_date >= run_date THEN 'current'
                ELSE 'backfill' END AS route,
           run_date
    FROM r0
),
routed AS (
    SELECT scheme_code, last_date, quote_date, gap, route,
           CASE route WHEN 'full' THEN run_date - 3650 WHEN 'backfill' THEN last_date + 1 END AS fetch_from,
           CASE WHEN route IN ('full', 'backfill') THEN run_date END AS fetch_to
    FROM routes
),
windows AS (
    SELECT scheme_code, route, CAST(k + 1 AS INTEGER) AS window_no,
           CAST(fetch_from + CAST(k * 1819 AS INTEGER) AS DATE) AS from_date,
           least(CAST(fetch_from + CAST(k * 1819 + 1818 AS INTEGER) AS DATE), fetch_to) AS to_date
    FROM (SELECT *, unnest(range(0, CAST(floor((fetch_to - fetch_from) / 1819) AS BIGINT) + 1)) AS k
          FROM routed WHERE route IN ('full', 'backfill'))
)
SELECT * FROM windows
