-- The newest saved report, typed; NaN becomes null and codes are canonical.
WITH newest AS (
    SELECT * FROM returns_report_runs WHERE run_date = (SELECT max(run_date) FROM returns_report_runs)
)
SELECT nav_date, CASE WHEN isnan(nav) THEN NULL ELSE nav END AS nav, CASE WHEN isnan(abs_1d) THEN NULL ELSE abs_1d END AS abs_1d, CASE WHEN isnan(abs_1m) THEN NULL ELSE abs_1m END AS abs_1m, CASE WHEN isnan(abs_3m) THEN NULL ELSE abs_3m END AS abs_3m, CASE WHEN isnan(abs_6m) THEN NULL ELSE abs_6m END AS abs_6m, CASE WHEN isnan(abs_ytd) THEN NULL ELSE abs_ytd END AS abs_ytd, CASE WHEN isnan(abs_1y) THEN NULL ELSE abs_1y END AS abs_1y, CASE WHEN isnan(abs_2y) THEN NULL ELSE abs_2y END AS abs_2y, CASE WHEN isnan(abs_3y) THEN NULL ELSE abs_3y END AS abs_3y, CASE WHEN isnan(abs_5y) THEN NULL ELSE abs_5y END AS abs_5y, CASE WHEN isnan(abs_10y) THEN NULL ELSE abs_10y END AS abs_10y, CASE WHEN isnan(abs_inception) THEN NULL ELSE abs_inception END AS abs_inception, CASE WHEN isnan(cagr_1y) THEN NULL ELSE cagr_1y END AS cagr_1y, CASE WHEN isnan(cagr_2y) THEN NULL ELSE cagr_2y END AS cagr_2y, CASE WHEN isnan(cagr_3y) THEN NULL ELSE cagr_3y END AS cagr_3y, CASE WHEN isnan(cagr_5y) THEN NULL ELSE cagr_5y END AS cagr_5y, CASE WHEN isnan(cagr_10y) THEN NULL ELSE cagr_10y END AS cagr_10y, CASE WHEN isnan(cagr_inception) THEN NULL ELSE cagr_inception END AS cagr_inception, isin, scheme_name, regexp_replace(scheme_code, '^([0-9]+)\.0+$', '\1') AS scheme_code FROM newest
