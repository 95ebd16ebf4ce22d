-- Stored rows with canonical scheme codes; rows without a price dropped.
SELECT regexp_replace(scheme_code, '^([0-9]+)\.0+$', '\1') AS scheme_code, nav_date, nav, row_seq
FROM nav_history WHERE nav IS NOT NULL
