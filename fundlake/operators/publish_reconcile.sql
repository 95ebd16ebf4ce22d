-- Published prices missing, extra or different against stored histories.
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
, expected AS (
    SELECT isin, nav_date, max(nav) AS expected_nav, min(nav) AS exp_min
    FROM (SELECT DISTINCT isin, nav_date, nav FROM attached
          WHERE isin IN (SELECT isin FROM fund_registry) AND nav_date BETWEEN DATE '2024-07-01' AND DATE '2026-06-30')
    GROUP BY isin, nav_date
),
pub AS (
    SELECT isin, nav_date, count(*) AS n, max(nav) AS mx, min(nav) AS mn FROM nav_published
    WHERE nav_date BETWEEN DATE '2024-07-01' AND DATE '2026-06-30' GROUP BY isin, nav_date
),
j AS (
    SELECT coalesce(e.isin, p.isin) AS isin, coalesce(e.nav_date, p.nav_date) AS nav_date, e.expected_nav, e.exp_min, p.n, p.mx, p.mn
    FROM expected e FULL OUTER JOIN pub p ON e.isin = p.isin AND e.nav_date = p.nav_date
)
SELECT isin, nav_date,
       CASE WHEN n IS NULL THEN 'missing' WHEN expected_nav IS NULL THEN 'extra' ELSE 'different' END AS status,
       expected_nav, CAST(coalesce(n, 0) AS BIGINT) AS published_navs, mx AS max_published_nav
FROM j
WHERE n IS NULL OR expected_nav IS NULL OR exp_min <> expected_nav
   OR abs(mx - expected_nav) > 1e-9 * abs(expected_nav) OR abs(mn - expected_nav) > 1e-9 * abs(expected_nav)
