-- Projected returns of registered ISINs.
WITH newest AS (
    SELECT * FROM returns_report_runs WHERE run_date = (SELECT max(run_date) FROM returns_report_runs)
),
projected AS (
    SELECT * FROM (
        SELECT regexp_replace(isin, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS isin, CASE WHEN isnan(abs_1m) THEN NULL ELSE abs_1m END AS return_1m, CASE WHEN isnan(abs_3m) THEN NULL ELSE abs_3m END AS return_3m, CASE WHEN isnan(abs_6m) THEN NULL ELSE abs_6m END AS return_6m, CASE WHEN isnan(abs_ytd) THEN NULL ELSE abs_ytd END AS return_ytd, CASE WHEN isnan(abs_1y) THEN NULL ELSE abs_1y END AS return_1y, CASE WHEN isnan(abs_3y) THEN NULL ELSE abs_3y END AS return_3y, CASE WHEN isnan(abs_5y) THEN NULL ELSE abs_5y END AS return_5y, CASE WHEN isnan(cagr_3y) THEN NULL ELSE cagr_3y END AS return_3y_carg, CASE WHEN isnan(cagr_5y) THEN NULL ELSE cagr_5y END AS return_5y_carg, CASE WHEN isnan(cagr_10y) THEN NULL ELSE cagr_10y END AS return_10y_carg, CASE WHEN isnan(abs_inception) THEN NULL ELSE abs_inception END AS return_since_inception, CASE WHEN isnan(cagr_inception) THEN NULL ELSE cagr_inception END AS return_since_inception_carg
        FROM newest)
    WHERE isin IS NOT NULL AND isin <> '' AND lower(isin) <> 'nan'
),
filtered AS (SELECT * FROM projected WHERE isin IN (SELECT isin FROM fund_registry))
SELECT * FROM filtered
