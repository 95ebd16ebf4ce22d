-- Clean history with each row's position within its scheme.
WITH clean AS (
    SELECT scheme_code, nav_date, arg_max(nav, row_seq) AS nav, max(row_seq) AS row_seq
    FROM (SELECT regexp_replace(scheme_code, '^([0-9]+)\.0+$', '\1') AS scheme_code, nav_date, nav, row_seq
          FROM nav_history WHERE nav IS NOT NULL)
    GROUP BY scheme_code, nav_date
)
SELECT scheme_code, nav_date, nav, CAST(row_number() OVER (PARTITION BY scheme_code ORDER BY nav_date) AS INTEGER) AS pos FROM clean
