-- Counts of a returns import of the newest report.
WITH newest AS (
    SELECT * FROM returns_report_runs WHERE run_date = (SELECT max(run_date) FROM returns_report_runs)
),
reg AS (SELECT DISTINCT isin FROM fund_registry WHERE isin IS NOT NULL)
, r AS (SELECT isin AS raw, regexp_replace(isin, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS isin FROM newest)
SELECT CAST(count(*) FILTER (WHERE raw IS NOT NULL) AS BIGINT) AS total_rows_processed,
       CAST(count(*) FILTER (WHERE isin <> '' AND lower(isin) <> 'nan' AND isin NOT IN (SELECT isin FROM reg)) AS BIGINT) AS funds_not_found,
       CAST(count(*) FILTER (WHERE isin <> '' AND lower(isin) <> 'nan' AND isin IN (SELECT isin FROM reg)
                               AND isin NOT IN (SELECT isin FROM fund_returns WHERE isin IS NOT NULL)) AS BIGINT) AS returns_inserted,
       CAST(count(*) FILTER (WHERE isin <> '' AND lower(isin) <> 'nan' AND isin IN (SELECT isin FROM reg)
                               AND isin IN (SELECT isin FROM fund_returns WHERE isin IS NOT NULL)) AS BIGINT) AS returns_updated
FROM r
