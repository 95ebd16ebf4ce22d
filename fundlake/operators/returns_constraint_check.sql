-- Rule violations of the published returns table (bound -100).
WITH reg AS (SELECT DISTINCT isin FROM fund_registry WHERE isin IS NOT NULL)
, rules AS (
    SELECT isin, 'min_return_1m' AS rule FROM fund_returns WHERE return_1m < -100 OR isnan(return_1m)
    UNION ALL SELECT isin, 'min_return_3m' AS rule FROM fund_returns WHERE return_3m < -100 OR isnan(return_3m)
    UNION ALL SELECT isin, 'min_return_6m' AS rule FROM fund_returns WHERE return_6m < -100 OR isnan(return_6m)
    UNION ALL SELECT isin, 'min_return_ytd' AS rule FROM fund_returns WHERE return_ytd < -100 OR isnan(return_ytd)
    UNION ALL SELECT isin, 'min_return_1y' AS rule FROM fund_returns WHERE return_1y < -100 OR isnan(return_1y)
    UNION ALL SELECT isin, 'min_return_3y' AS rule FROM fund_returns WHERE return_3y < -100 OR isnan(return_3y)
    UNION ALL SELECT isin, 'min_return_5y' AS rule FROM fund_returns WHERE return_5y < -100 OR isnan(return_5y)
    UNION ALL SELECT isin, 'isin_length' FROM fund_returns WHERE length(isin) > 12
    UNION ALL SELECT isin, 'registered' FROM fund_returns WHERE isin IS NOT NULL AND isin NOT IN (SELECT isin FROM reg)
)
SELECT rule, isin, CAST(count(*) AS BIGINT) AS n FROM rules GROUP BY rule, isin
UNION ALL
SELECT 'unique_key', isin, CAST(count(*) AS BIGINT) FROM fund_returns GROUP BY isin HAVING count(*) > 1
