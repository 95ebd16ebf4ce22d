-- Return since the first stored price; annualised from 366 days.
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
)
SELECT scheme_code, F AS first_date, CAST(L - F AS INTEGER) AS days, abs_return AS abs_inception,
       CASE WHEN L - F < 366 THEN abs_return ELSE cagr END AS cagr_inception
FROM metrics WHERE period = 'Inception'
