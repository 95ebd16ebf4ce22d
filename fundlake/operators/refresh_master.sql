-- Tracked list rebuilt from registered ISINs of the day's feed, by name.
WITH rparts AS (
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
SELECT CAST(row_number() OVER (ORDER BY scheme_name, isin, line_no) AS INTEGER) AS pos,
       isin, scheme_code, scheme_name
FROM refreshed
