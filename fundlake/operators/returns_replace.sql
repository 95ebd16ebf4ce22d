-- Published returns with the incoming ISINs deleted, then inserted afresh.
WITH newest AS (
    SELECT * FROM returns_report_runs WHERE run_date = (SELECT max(run_date) FROM returns_report_runs)
),
projected AS (
    SELECT * FROM (
        SELECT regexp_replace(isin, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS isin, CASE WHEN isnan(abs_1m) THEN NULL ELSE abs_1m END AS return_1m, CASE WHEN isnan(abs_3m) THEN NULL ELSE abs_3m END AS return_3m, CASE WHEN isnan(abs_6m) THEN NULL ELSE abs_6m END AS return_6m, CASE WHEN isnan(abs_ytd) THEN NULL ELSE abs_ytd END AS return_ytd, CASE WHEN isnan(abs_1y) THEN NULL ELSE abs_1y END AS return_1y, CASE WHEN isnan(abs_3y) THEN NULL ELSE abs_3y END AS return_3y, CASE WHEN isnan(abs_5y) THEN NULL ELSE abs_5y END AS return_5y, CASE WHEN isnan(cagr_3y) THEN NULL ELSE cagr_3y END AS return_3y_carg, CASE WHEN isnan(cagr_5y) THEN NULL ELSE cagr_5y END AS return_5y_carg, CASE WHEN isnan(cagr_10y) THEN NULL ELSE cagr_10y END AS return_10y_carg, CASE WHEN isnan(abs_inception) THEN NULL ELSE abs_inception END AS return_since_inception, CASE WHEN isnan(cagr_inception) THEN NULL ELSE cagr_inception END AS return_since_inception_carg
        FROM newest)
    WHERE isin IS NOT NULL AND isin <> '' AND lower(isin) <> 'nan'
),
filtered AS (SELECT * FROM projected WHERE isin IN (SELECT isin FROM fund_registry)),
inc AS (
    SELECT isin, arg_max(return_1m, (return_1m, return_3m, return_6m, return_ytd, return_1y, return_3y, return_5y, return_3y_carg, return_5y_carg, return_10y_carg, return_since_inception, return_since_inception_carg)) AS return_1m, arg_max(return_3m, (return_1m, return_3m, return_6m, return_ytd, return_1y, return_3y, return_5y, return_3y_carg, return_5y_carg, return_10y_carg, return_since_inception, return_since_inception_carg)) AS return_3m, arg_max(return_6m, (return_1m, return_3m, return_6m, return_ytd, return_1y, return_3y, return_5y, return_3y_carg, return_5y_carg, return_10y_carg, return_since_inception, return_since_inception_carg)) AS return_6m, arg_max(return_ytd, (return_1m, return_3m, return_6m, return_ytd, return_1y, return_3y, return_5y, return_3y_carg, return_5y_carg, return_10y_carg, return_since_inception, return_since_inception_carg)) AS return_ytd, arg_max(return_1y, (return_1m, return_3m, return_6m, return_ytd, return_1y, return_3y, return_5y, return_3y_carg, return_5y_carg, return_10y_carg, return_since_inception, return_since_inception_carg)) AS return_1y, arg_max(return_3y, (return_1m, return_3m, return_6m, return_ytd, return_1y, return_3y, return_5y, return_3y_carg, return_5y_carg, return_10y_carg, return_since_inception, return_since_inception_carg)) AS return_3y, arg_max(return_5y, (return_1m, return_3m, return_6m, return_ytd, return_1y, return_3y, return_5y, return_3y_carg, return_5y_carg, return_10y_carg, return_since_inception, return_since_inception_carg)) AS return_5y, arg_max(return_3y_carg, (return_1m, return_3m, return_6m, return_ytd, return_1y, return_3y, return_5y, return_3y_carg, return_5y_carg, return_10y_carg, return_since_inception, return_since_inception_carg)) AS return_3y_carg, arg_max(return_5y_carg, (return_1m, return_3m, return_6m, return_ytd, return_1y, return_3y, return_5y, return_3y_carg, return_5y_carg, return_10y_carg, return_since_inception, return_since_inception_carg)) AS return_5y_carg, arg_max(return_10y_carg, (return_1m, return_3m, return_6m, return_ytd, return_1y, return_3y, return_5y, return_3y_carg, return_5y_carg, return_10y_carg, return_since_inception, return_since_inception_carg)) AS return_10y_carg, arg_max(return_since_inception, (return_1m, return_3m, return_6m, return_ytd, return_1y, return_3y, return_5y, return_3y_carg, return_5y_carg, return_10y_carg, return_since_inception, return_since_inception_carg)) AS return_since_inception, arg_max(return_since_inception_carg, (return_1m, return_3m, return_6m, return_ytd, return_1y, return_3y, return_5y, return_3y_carg, return_5y_carg, return_10y_carg, return_since_inception, return_since_inception_carg)) AS return_since_inception_carg
    FROM filtered GROUP BY isin
)
, kept AS (SELECT * FROM fund_returns WHERE isin IS NULL OR isin NOT IN (SELECT isin FROM filtered))
SELECT t.isin, CASE WHEN i.isin IS NOT NULL THEN i.return_1m ELSE t.return_1m END AS return_1m, CASE WHEN i.isin IS NOT NULL THEN i.return_3m ELSE t.return_3m END AS return_3m, CASE WHEN i.isin IS NOT NULL THEN i.return_6m ELSE t.return_6m END AS return_6m, CASE WHEN i.isin IS NOT NULL THEN i.return_ytd ELSE t.return_ytd END AS return_ytd, CASE WHEN i.isin IS NOT NULL THEN i.return_1y ELSE t.return_1y END AS return_1y, CASE WHEN i.isin IS NOT NULL THEN i.return_3y ELSE t.return_3y END AS return_3y, CASE WHEN i.isin IS NOT NULL THEN i.return_5y ELSE t.return_5y END AS return_5y, CASE WHEN i.isin IS NOT NULL THEN i.return_3y_carg ELSE t.return_3y_carg END AS return_3y_carg, CASE WHEN i.isin IS NOT NULL THEN i.return_5y_carg ELSE t.return_5y_carg END AS return_5y_carg, CASE WHEN i.isin IS NOT NULL THEN i.return_10y_carg ELSE t.return_10y_carg END AS return_10y_carg, CASE WHEN i.isin IS NOT NULL THEN i.return_since_inception ELSE t.return_since_inception END AS return_since_inception, CASE WHEN i.isin IS NOT NULL THEN i.return_since_inception_carg ELSE t.return_since_inception_carg END AS return_since_inception_carg,
       CASE WHEN i.isin IS NOT NULL THEN (SELECT CAST(max(feed_date) AS TIMESTAMP) + INTERVAL 20 HOUR FROM nav_feed_lines) ELSE t.last_updated END AS last_updated, t.created_at
FROM kept t LEFT JOIN inc i ON t.isin = i.isin
UNION ALL
SELECT i.isin, i.return_1m, i.return_3m, i.return_6m, i.return_ytd, i.return_1y, i.return_3y, i.return_5y, i.return_3y_carg, i.return_5y_carg, i.return_10y_carg, i.return_since_inception, i.return_since_inception_carg, (SELECT CAST(max(feed_date) AS TIMESTAMP) + INTERVAL 20 HOUR FROM nav_feed_lines), (SELECT CAST(max(feed_date) AS TIMESTAMP) + INTERVAL 20 HOUR FROM nav_feed_lines)
FROM inc i WHERE i.isin NOT IN (SELECT isin FROM kept WHERE isin IS NOT NULL)
