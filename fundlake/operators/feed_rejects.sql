-- Quote-like feed lines that give no valid quote, with the first failing reason.
WITH s AS (
    SELECT feed_date, line_no, line, regexp_replace(line, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM nav_feed_lines
),
p AS (
    SELECT feed_date, line_no, line, string_split(t, ';') AS f FROM s WHERE t <> '' AND contains(t, ';')
)
SELECT feed_date, line_no,
       CASE WHEN len(f) < 6 THEN 'short'
            WHEN NOT regexp_full_match(f[1], '[0-9]+') THEN 'bad_code'
            WHEN NOT regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_nav'
            WHEN CASE WHEN regexp_full_match(f[6], '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(f[6], '%d-%b-%Y') AS DATE) END IS NULL THEN 'bad_date' END AS reason,
       line
FROM p
WHERE len(f) < 6 OR NOT regexp_full_match(f[1], '[0-9]+')
   OR NOT regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?') OR CASE WHEN regexp_full_match(f[6], '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(f[6], '%d-%b-%Y') AS DATE) END IS NULL
