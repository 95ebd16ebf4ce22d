-- Each scheme's latest valid quote of the day's feed.
WITH parts AS (
    SELECT feed_date, line_no, string_split(regexp_replace(line, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ';') AS f FROM nav_feed_lines
),
feed AS (
    SELECT feed_date, line_no, f[1] AS scheme_code, CASE WHEN f[2] IN ('', '-') THEN NULL ELSE f[2] END AS isin_payout,
           CASE WHEN f[3] IN ('', '-') THEN NULL ELSE f[3] END AS isin_reinvest, f[4] AS scheme_name, f[5] AS nav_text, f[6] AS date_text
    FROM parts WHERE len(f) >= 6 AND regexp_full_match(f[1], '[0-9]+')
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
)
SELECT scheme_code, quote_date, nav FROM quotes
