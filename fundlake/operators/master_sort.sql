-- Tracked list numbered by code-point name order, then ISIN, then code.
WITH master AS (
    SELECT isin,
           CASE WHEN scheme_code IS NULL OR regexp_replace(scheme_code, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' OR scheme_code IN ('nan', 'None')
                THEN NULL ELSE regexp_replace(scheme_code, '^([0-9]+)\.0+$', '\1') END AS scheme_code,
           scheme_name
    FROM scheme_master
)
SELECT CAST(row_number() OVER (ORDER BY scheme_name, isin, scheme_code NULLS FIRST) AS INTEGER) AS pos,
       isin, scheme_code, scheme_name
FROM master
