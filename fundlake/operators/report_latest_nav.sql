-- Latest price of each newest-report row with ISIN, date and NAV present.
WITH newest AS (
    SELECT * FROM returns_report_runs WHERE run_date = (SELECT max(run_date) FROM returns_report_runs)
)
SELECT isin, nav_date, nav FROM newest
WHERE isin IS NOT NULL AND nav_date IS NOT NULL AND nav IS NOT NULL AND NOT isnan(nav)
