-- Price table replaced by the accepted prices unless the input is empty.
WITH newest AS (
    SELECT * FROM returns_report_runs WHERE run_date = (SELECT max(run_date) FROM returns_report_runs)
),
reg AS (SELECT DISTINCT isin FROM fund_registry WHERE isin IS NOT NULL),
validated AS (
    SELECT v.isin, v.nav_date, v.nav,
           CASE WHEN v.isin IS NULL OR v.isin = '' OR lower(v.isin) = 'nan' OR length(v.isin) < 8 THEN 'bad_isin'
                WHEN v.isin NOT IN (SELECT isin FROM reg) THEN 'unregistered'
                WHEN v.nav_date IS NULL THEN 'bad_date'
                WHEN v.nav IS NULL OR isnan(v.nav) THEN 'bad_nav'
                ELSE 'accepted' END AS status
    FROM (SELECT regexp_replace(isin, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS isin, nav_date, nav FROM newest) v
)
, inc AS (SELECT isin, nav_date, max(nav) AS nav FROM validated WHERE status = 'accepted' GROUP BY isin, nav_date)
SELECT isin, nav_date, nav, created_at, updated_at FROM nav_published WHERE (SELECT count(*) FROM validated) = 0
UNION ALL
SELECT isin, nav_date, nav, (SELECT CAST(max(feed_date) AS TIMESTAMP) + INTERVAL 20 HOUR FROM nav_feed_lines) AS created_at, (SELECT CAST(max(feed_date) AS TIMESTAMP) + INTERVAL 20 HOUR FROM nav_feed_lines) AS updated_at FROM inc WHERE (SELECT count(*) FROM validated) > 0
