WITH k AS (SELECT chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS ws),
g AS (SELECT CAST(y AS VARCHAR) AS YEAR, lc.LocationAbbr, mc.SubMeasureID
      FROM range(2011, 2025) t(y), location_codes lc, measure_codes mc),
cov AS (SELECT DISTINCT regexp_replace(YEAR, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g') AS YEAR, regexp_replace(LocationAbbr, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g') AS LocationAbbr, regexp_replace(SubMeasureID, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g') AS SubMeasureID FROM estimate_rows, k)
SELECT g.* FROM g WHERE NOT EXISTS (SELECT 1 FROM cov WHERE cov.YEAR = g.YEAR AND cov.LocationAbbr = g.LocationAbbr AND cov.SubMeasureID = g.SubMeasureID)
