-- Keyword-built list of the day's feed in line order.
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
)
SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS pos, line_no,
       coalesce(isin_payout, isin_reinvest) AS isin, scheme_code, scheme_name
FROM day_feed
WHERE (contains(lower(scheme_name), 'liquid') OR contains(lower(scheme_name), 'quant') OR contains(lower(scheme_name), 'gilt'))
  AND NOT (contains(lower(scheme_name), 'direct') OR contains(lower(scheme_name), 'idcw')
           OR contains(lower(scheme_name), 'etf') OR contains(lower(scheme_name), 'bonus option'))
  AND coalesce(isin_payout, isin_reinvest) IS NOT NULL
