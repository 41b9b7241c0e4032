-- Parsed view of the estimate table shared by the queries below: white space (ASCII
-- controls, no-break space, Unicode spaces) stripped at both ends; Data_Value and
-- Sample_Size read as decimal numbers, NaN or Infinity, anything else null.
WITH k AS (SELECT chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS ws),
p AS (
  SELECT e.*, k.ws,
         CASE WHEN regexp_full_match(regexp_replace(e.Data_Value, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(e.Data_Value, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(e.Data_Value, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '[+-]?nan') THEN CAST('nan' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(e.Data_Value, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '\+?inf(inity)?') THEN CAST('inf' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(e.Data_Value, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE) END AS v,
         CASE WHEN regexp_full_match(regexp_replace(e.Sample_Size, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(e.Sample_Size, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(e.Sample_Size, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '[+-]?nan') THEN CAST('nan' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(e.Sample_Size, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '\+?inf(inity)?') THEN CAST('inf' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(e.Sample_Size, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE) END AS w,
         coalesce(regexp_replace(e.LocationDesc, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), '') AS loc,
         coalesce(regexp_replace(e.Age, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), '') AS age_key,
         regexp_replace(e.Gender, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g') AS g,
         coalesce(regexp_replace(e.YEAR, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), '') AS yr
  FROM estimate_rows e, k
),
c AS (SELECT * FROM p WHERE v IS NOT NULL AND w IS NOT NULL),
sy AS (SELECT yr AS YEAR, loc AS LocationDesc, sum(v / 100 * w) / nullif(sum(w), 0) AS usage FROM c GROUP BY yr, loc)
SELECT LocationDesc, max(usage) FILTER (WHERE YEAR = '2011') AS y2011, max(usage) FILTER (WHERE YEAR = '2012') AS y2012, max(usage) FILTER (WHERE YEAR = '2013') AS y2013, max(usage) FILTER (WHERE YEAR = '2014') AS y2014, max(usage) FILTER (WHERE YEAR = '2015') AS y2015, max(usage) FILTER (WHERE YEAR = '2016') AS y2016, max(usage) FILTER (WHERE YEAR = '2017') AS y2017, max(usage) FILTER (WHERE YEAR = '2018') AS y2018, max(usage) FILTER (WHERE YEAR = '2019') AS y2019, max(usage) FILTER (WHERE YEAR = '2020') AS y2020, max(usage) FILTER (WHERE YEAR = '2021') AS y2021, max(usage) FILTER (WHERE YEAR = '2022') AS y2022, max(usage) FILTER (WHERE YEAR = '2023') AS y2023, max(usage) FILTER (WHERE YEAR = '2024') AS y2024
FROM sy WHERE YEAR BETWEEN '2011' AND '2024' AND length(YEAR) = 4 GROUP BY LocationDesc
