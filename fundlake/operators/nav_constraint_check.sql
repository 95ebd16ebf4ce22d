-- Rule violations of the published price table.
WITH reg AS (SELECT DISTINCT isin FROM fund_registry WHERE isin IS NOT NULL)
, rules AS (
    SELECT isin, nav_date, 'isin_null' AS rule FROM nav_published WHERE isin IS NULL
    UNION ALL SELECT isin, nav_date, 'date_null' FROM nav_published WHERE nav_date IS NULL
    UNION ALL SELECT isin, nav_date, 'nav_null' FROM nav_published WHERE nav IS NULL
    UNION ALL SELECT isin, nav_date, 'isin_length' FROM nav_published WHERE length(isin) > 12
    UNION ALL SELECT isin, nav_date, 'nav_min' FROM nav_published WHERE nav < 0 OR isnan(nav)
    UNION ALL SELECT isin, nav_date, 'registered' FROM nav_published WHERE isin IS NOT NULL AND isin NOT IN (SELECT isin FROM reg)
)
SELECT rule, isin, nav_date, CAST(count(*) AS BIGINT) AS n FROM rules GROUP BY rule, isin, nav_date
UNION ALL
SELECT 'unique_key', isin, nav_date, CAST(count(*) AS BIGINT) FROM nav_published GROUP BY isin, nav_date HAVING count(*) > 1
