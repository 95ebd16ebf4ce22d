-- ISIN to scheme code from the day's feed; the last line wins.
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
)
SELECT isin, scheme_code FROM code_map
