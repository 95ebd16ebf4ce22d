-- Distinct key values of the registry and of the published returns table.
SELECT DISTINCT 'registry' AS source, isin FROM fund_registry
UNION
SELECT DISTINCT 'returns' AS source, isin FROM fund_returns
