-- Wide returns report of every tracked fund (ASOF join per period).
WITH clean AS (
    SELECT scheme_code, nav_date, arg_max(nav, row_seq) AS nav, max(row_seq) AS row_seq
    FROM (SELECT regexp_replace(scheme_code, '^([0-9]+)\.0+$', '\1') AS scheme_code, nav_date, nav, row_seq
          FROM nav_history WHERE nav IS NOT NULL)
    GROUP BY scheme_code, nav_date
),
bounds AS (
    SELECT scheme_code, max(nav_date) AS L, arg_max(nav, nav_date) AS N, min(nav_date) AS F, arg_min(nav, nav_date) AS P0
    FROM clean GROUP BY scheme_code
),
targets AS (
    SELECT scheme_code, L, N, F, P0, period, CASE period WHEN '1D' THEN L - 1 WHEN '1M' THEN CAST(L - INTERVAL 1 MONTH AS DATE) WHEN '3M' THEN CAST(L - INTERVAL 3 MONTH AS DATE) WHEN '6M' THEN CAST(L - INTERVAL 6 MONTH AS DATE) WHEN 'YTD' THEN make_date(year(L) - 1, 12, 31) WHEN '1Y' THEN CAST(L - INTERVAL 12 MONTH AS DATE) WHEN '2Y' THEN CAST(L - INTERVAL 24 MONTH AS DATE) WHEN '3Y' THEN CAST(L - INTERVAL 36 MONTH AS DATE) WHEN '5Y' THEN CAST(L - INTERVAL 60 MONTH AS DATE) WHEN '10Y' THEN CAST(L - INTERVAL 120 MONTH AS DATE) WHEN 'Inception' THEN F END AS target_date
    FROM (SELECT *, unnest(['1D', '1M', '3M', '6M', 'YTD', '1Y', '2Y', '3Y', '5Y', '10Y', 'Inception']) AS period FROM bounds)
),
anchored AS (
    SELECT t.scheme_code, t.L, t.N, t.F, t.P0, t.period, t.target_date, c.nav_date AS anchor_date, c.nav AS anchor_nav
    FROM targets t ASOF LEFT JOIN clean c ON t.scheme_code = c.scheme_code AND t.target_date >= c.nav_date
),
metrics AS (
    SELECT *,
           CASE WHEN anchor_nav IS NULL OR anchor_nav = 0 OR NOT isfinite(N / anchor_nav - 1) THEN NULL
                ELSE N / anchor_nav - 1 END AS abs_return,
           CASE WHEN anchor_nav IS NULL OR anchor_nav = 0 OR L = anchor_date THEN NULL
                WHEN NOT isfinite(power(N / anchor_nav, 365.25 / (L - anchor_date)) - 1) THEN NULL
                ELSE power(N / anchor_nav, 365.25 / (L - anchor_date)) - 1 END AS cagr
    FROM anchored
),
master AS (
    SELECT isin,
           CASE WHEN scheme_code IS NULL OR regexp_replace(scheme_code, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' OR scheme_code IN ('nan', 'None')
                THEN NULL ELSE regexp_replace(scheme_code, '^([0-9]+)\.0+$', '\1') END AS scheme_code,
           scheme_name
    FROM scheme_master
),
wide AS (
    SELECT scheme_code, max(L) AS nav_date, max(N) AS nav,
       max(abs_return) FILTER (WHERE period = '1D') AS abs_1d,
       max(abs_return) FILTER (WHERE period = '1M') AS abs_1m,
       max(abs_return) FILTER (WHERE period = '3M') AS abs_3m,
       max(abs_return) FILTER (WHERE period = '6M') AS abs_6m,
       max(abs_return) FILTER (WHERE period = 'YTD') AS abs_ytd,
       max(abs_return) FILTER (WHERE period = '1Y') AS abs_1y,
       max(abs_return) FILTER (WHERE period = '2Y') AS abs_2y,
       max(abs_return) FILTER (WHERE period = '3Y') AS abs_3y,
       max(abs_return) FILTER (WHERE period = '5Y') AS abs_5y,
       max(abs_return) FILTER (WHERE period = '10Y') AS abs_10y,
       max(abs_return) FILTER (WHERE period = 'Inception') AS abs_inception,
       max(cagr) FILTER (WHERE period = '1Y') AS cagr_1y,
       max(cagr) FILTER (WHERE period = '2Y') AS cagr_2y,
       max(cagr) FILTER (WHERE period = '3Y') AS cagr_3y,
       max(cagr) FILTER (WHERE period = '5Y') AS cagr_5y,
       max(cagr) FILTER (WHERE period = '10Y') AS cagr_10y,
       max(CASE WHEN L - F < 366 THEN abs_return ELSE cagr END) FILTER (WHERE period = 'Inception') AS cagr_inception
    FROM metrics GROUP BY scheme_code
)
SELECT w.nav_date, w.nav, w.abs_1d, w.abs_1m, w.abs_3m, w.abs_6m, w.abs_ytd, w.abs_1y, w.abs_2y, w.abs_3y, w.abs_5y,
       w.abs_10y, w.abs_inception, w.cagr_1y, w.cagr_2y, w.cagr_3y, w.cagr_5y, w.cagr_10y, w.cagr_inception,
       m.isin, m.scheme_name, m.scheme_code
FROM master m JOIN wide w ON m.scheme_code = w.scheme_code
