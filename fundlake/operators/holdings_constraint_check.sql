-- Rule violations of the holdings table.
WITH reg AS (SELECT DISTINCT isin FROM fund_registry WHERE isin IS NOT NULL)
, rules AS (
    SELECT isin, instrument_isin, 'null_isin' AS rule FROM fund_holdings WHERE isin IS NULL
    UNION ALL SELECT isin, instrument_isin, 'null_instrument_isin' AS rule FROM fund_holdings WHERE instrument_isin IS NULL
    UNION ALL SELECT isin, instrument_isin, 'null_instrument_name' AS rule FROM fund_holdings WHERE instrument_name IS NULL
    UNION ALL SELECT isin, instrument_isin, 'null_instrument_type' AS rule FROM fund_holdings WHERE instrument_type IS NULL
    UNION ALL SELECT isin, instrument_isin, 'null_scheme_name' AS rule FROM fund_holdings WHERE scheme_name IS NULL
    UNION ALL SELECT isin, instrument_isin, 'null_percentage_to_nav' AS rule FROM fund_holdings WHERE percentage_to_nav IS NULL
    UNION ALL SELECT isin, instrument_isin, 'length_isin' FROM fund_holdings WHERE length(isin) > 12
    UNION ALL SELECT isin, instrument_isin, 'length_instrument_isin' FROM fund_holdings WHERE length(instrument_isin) > 12
    UNION ALL SELECT isin, instrument_isin, 'length_instrument_type' FROM fund_holdings WHERE length(instrument_type) > 100
    UNION ALL SELECT isin, instrument_isin, 'length_instrument_name' FROM fund_holdings WHERE length(instrument_name) > 255
    UNION ALL SELECT isin, instrument_isin, 'length_scheme_name' FROM fund_holdings WHERE length(scheme_name) > 255
    UNION ALL SELECT isin, instrument_isin, 'length_sector' FROM fund_holdings WHERE length(sector) > 255
    UNION ALL SELECT isin, instrument_isin, 'length_amc_name' FROM fund_holdings WHERE length(amc_name) > 255
    UNION ALL SELECT isin, instrument_isin, 'weight_range' FROM fund_holdings WHERE percentage_to_nav < 0 OR percentage_to_nav > 100 OR isnan(percentage_to_nav)
    UNION ALL SELECT isin, instrument_isin, 'registered' FROM fund_holdings WHERE isin IS NOT NULL AND isin NOT IN (SELECT isin FROM reg)
)
SELECT rule, isin, instrument_isin, CAST(count(*) AS BIGINT) AS n FROM rules GROUP BY rule, isin, instrument_isin
UNION ALL
SELECT 'unique_key', isin, instrument_isin, CAST(count(*) AS BIGINT) FROM fund_holdings GROUP BY isin, instrument_isin HAVING count(*) > 1
