-- Rule violations of the fund registry.
WITH rules AS (
    SELECT isin, 'null_isin' AS rule FROM fund_registry WHERE isin IS NULL
    UNION ALL SELECT isin, 'null_scheme_name' AS rule FROM fund_registry WHERE scheme_name IS NULL
    UNION ALL SELECT isin, 'null_fund_type' AS rule FROM fund_registry WHERE fund_type IS NULL
    UNION ALL SELECT isin, 'null_amc_name' AS rule FROM fund_registry WHERE amc_name IS NULL
    UNION ALL SELECT isin, 'length_isin' FROM fund_registry WHERE length(isin) > 12
    UNION ALL SELECT isin, 'length_scheme_name' FROM fund_registry WHERE length(scheme_name) > 255
    UNION ALL SELECT isin, 'length_fund_type' FROM fund_registry WHERE length(fund_type) > 50
    UNION ALL SELECT isin, 'length_fund_subtype' FROM fund_registry WHERE length(fund_subtype) > 100
    UNION ALL SELECT isin, 'length_amc_name' FROM fund_registry WHERE length(amc_name) > 100
)
SELECT rule, isin, CAST(count(*) AS BIGINT) AS n FROM rules GROUP BY rule, isin
UNION ALL
SELECT 'unique_key', isin, CAST(count(*) AS BIGINT) FROM fund_registry GROUP BY isin HAVING count(*) > 1
