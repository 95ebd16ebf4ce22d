-- First and last date and price, and row count, per scheme.
WITH clean AS (
    SELECT scheme_code, nav_date, arg_max(nav, row_seq) AS nav, max(row_seq) AS row_seq
    FROM (SELECT regexp_replace(scheme_code, '^([0-9]+)\.0+$', '\1') AS scheme_code, nav_date, nav, row_seq
          FROM nav_history WHERE nav IS NOT NULL)
    GROUP BY scheme_code, nav_date
)
SELECT scheme_code, min(nav_date) AS first_date, arg_min(nav, nav_date) AS first_nav,
       max(nav_date) AS last_date, arg_max(nav, nav_date) AS last_nav, count(*) AS row_count
FROM clean GROUP BY scheme_code
