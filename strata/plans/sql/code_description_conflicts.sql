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
l AS (
  SELECT 'LocationAbbr' AS code_column, coalesce(regexp_replace(LocationAbbr, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), '') AS code, coalesce(regexp_replace(LocationDesc, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), '') AS text FROM p
  UNION ALL SELECT 'TopicId', coalesce(regexp_replace(TopicId, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), ''), coalesce(regexp_replace(TopicDesc, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), '') FROM p
  UNION ALL SELECT 'MeasureId', coalesce(regexp_replace(MeasureId, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), ''), coalesce(regexp_replace(MeasureDesc, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), '') FROM p
  UNION ALL SELECT 'StratificationID1', coalesce(trim(StratificationID1, ws), ''), coalesce(regexp_replace(Gender, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), '') FROM p
  UNION ALL SELECT 'StratificationID2', coalesce(trim(StratificationID2, ws), ''), coalesce(regexp_replace(Age, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), '') FROM p
  UNION ALL SELECT 'StratificationID3', coalesce(trim(StratificationID3, ws), ''), coalesce(regexp_replace(Race, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), '') FROM p
  UNION ALL SELECT 'StratificationID4', coalesce(trim(StratificationID4, ws), ''), coalesce(regexp_replace(Education, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), '') FROM p
)
SELECT code_column, code, list_sort(list(DISTINCT text)) AS texts, CAST(count(*) AS BIGINT) AS n_rows
FROM l GROUP BY code_column, code HAVING count(DISTINCT text) >= 2
