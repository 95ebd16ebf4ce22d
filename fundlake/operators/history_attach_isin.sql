-- Stored prices with the ISINs of the tracked list.
WITH clean AS (
    SELECT scheme_code, nav_date, arg_max(nav, row_seq) AS nav, max(row_seq) AS row_seq
    FROM (SELECT regexp_replace(scheme_code, '^([0-9]+)\.0+$', '\1') AS scheme_code, nav_date, nav, row_seq
          FROM nav_history WHERE nav IS NOT NULL)
    GROUP BY scheme_code, nav_date
),
master AS (
    SELECT isin,
           CASE WHEN scheme_code IS NULL OR regexp_replace(scheme_code, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' OR scheme_code IN ('nan', 'None')
                THEN NULL ELSE regexp_replace(scheme_code, '^([0-9]+)\.0+$', '\1') END AS scheme_code,
           scheme_name
    FROM scheme_master
),
attached AS (
    SELECT m.isin, m.scheme_code, c.nav_date, c.nav
    FROM master m JOIN clean c ON m.scheme_code = c.scheme_code
    WHERE m.isin IS NOT NULL AND m.scheme_code IS NOT NULL
)
SELECT * FROM attached
