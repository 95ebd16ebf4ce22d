-- Counts of filling codes and rebuilding the tracked list.
WITH parts AS (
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
rparts AS (
    SELECT line_no, string_split(regexp_replace(line, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ';') AS f FROM nav_feed_lines
    WHERE feed_date = (SELECT max(feed_date) FROM nav_feed_lines)
),
reg AS (SELECT DISTINCT isin FROM fund_registry WHERE isin IS NOT NULL),
refreshed AS (
    SELECT CASE WHEN p.f[2] IN (SELECT isin FROM reg) THEN p.f[2] ELSE p.f[3] END AS isin,
           p.f[1] AS scheme_code, p.f[4] AS scheme_name, p.line_no
    FROM rparts p
    WHERE len(p.f) >= 6 AND (p.f[2] IN (SELECT isin FROM reg) OR p.f[3] IN (SELECT isin FROM reg))
)
SELECT CAST((SELECT count(*) FROM master WHERE scheme_code IS NULL) - (SELECT count(*) FROM filled WHERE scheme_code IS NULL) AS BIGINT) AS codes_filled,
       CAST((SELECT count(*) FROM filled WHERE scheme_code IS NULL) AS BIGINT) AS codes_missing,
       CAST((SELECT count(*) FROM filled) AS BIGINT) AS master_rows,
       CAST((SELECT count(*) FROM refreshed) AS BIGINT) AS refreshed_rows,
       CAST((SELECT count(DISTINCT isin) FROM fund_registry) AS BIGINT) AS registry_isins,
       CAST((SELECT count(*) FROM reg WHERE isin NOT IN (SELECT isin FROM refreshed)) AS BIGINT) AS unmatched_isins
