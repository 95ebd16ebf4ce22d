-- As-of price of every scheme at every month end of its life.
WITH clean AS (
    SELECT scheme_code, nav_date, arg_max(nav, row_seq) AS nav, max(row_seq) AS row_seq
    FROM (SELECT regexp_replace(scheme_code, '^([0-9]+)\.0+$', '\1') AS scheme_code, nav_date, nav, row_seq
          FROM nav_history WHERE nav IS NOT NULL)
    GROUP BY scheme_code, nav_date
)
, b AS (SELECT scheme_code, min(nav_date) AS f, max(nav_date) AS l FROM clean GROUP BY scheme_code),
m AS (
    SELECT scheme_code, CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
    FROM (SELECT scheme_code, unnest(generate_series(date_trunc('month', f), date_trunc('month', l), INTERVAL 1 MONTH)) AS m FROM b)
)
SELECT m.scheme_code, m.month_end, c.nav_date AS asof_date, c.nav
FROM m ASOF JOIN clean c ON m.scheme_code = c.scheme_code AND m.month_end >= c.nav_date
