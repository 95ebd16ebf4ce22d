-- One-year return as of every stored date (ASOF join).
WITH clean AS (
    SELECT scheme_code, nav_date, arg_max(nav, row_seq) AS nav, max(row_seq) AS row_seq
    FROM (SELECT regexp_replace(scheme_code, '^([0-9]+)\.0+$', '\1') AS scheme_code, nav_date, nav, row_seq
          FROM nav_history WHERE nav IS NOT NULL)
    GROUP BY scheme_code, nav_date
)
, t AS (SELECT scheme_code, nav_date, nav, CAST(nav_date - INTERVAL 12 MONTH AS DATE) AS target FROM clean)
SELECT t.scheme_code, t.nav_date, a.nav_date AS anchor_date,
       CASE WHEN a.nav = 0 OR NOT isfinite(t.nav / a.nav - 1) THEN NULL ELSE t.nav / a.nav - 1 END AS abs_1y
FROM t ASOF JOIN clean a ON t.scheme_code = a.scheme_code AND t.target >= a.nav_date
