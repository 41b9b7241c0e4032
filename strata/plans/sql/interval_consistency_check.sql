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
q AS (SELECT batch_id, line_no, v, CASE WHEN regexp_full_match(regexp_replace(Data_Value_Std_Err, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(Data_Value_Std_Err, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(Data_Value_Std_Err, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '[+-]?nan') THEN CAST('nan' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(Data_Value_Std_Err, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '\+?inf(inity)?') THEN CAST('inf' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(Data_Value_Std_Err, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE) END AS se, CASE WHEN regexp_full_match(regexp_replace(Low_Confidence_Limit, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(Low_Confidence_Limit, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(Low_Confidence_Limit, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '[+-]?nan') THEN CAST('nan' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(Low_Confidence_Limit, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '\+?inf(inity)?') THEN CAST('inf' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(Low_Confidence_Limit, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE) END AS lo, CASE WHEN regexp_full_match(regexp_replace(High_Confidence_Limit, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(High_Confidence_Limit, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(High_Confidence_Limit, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '[+-]?nan') THEN CAST('nan' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(High_Confidence_Limit, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '\+?inf(inity)?') THEN CAST('inf' AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(High_Confidence_Limit, '^[\t\n\x0B\f\r\x1C-\x1F\pZ]+|[\t\n\x0B\f\r\x1C-\x1F\pZ]+$', '', 'g')), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE) END AS hi FROM p, k),
f AS (
  SELECT batch_id, line_no, list_filter([
    CASE WHEN lo > hi THEN 'low_above_high' END, CASE WHEN v < lo THEN 'value_below_low' END,
    CASE WHEN v > hi THEN 'value_above_high' END, CASE WHEN se < 0 THEN 'negative_se' END], lambda x: x IS NOT NULL) AS reasons
  FROM q WHERE NOT isnan(v) AND NOT isnan(se) AND NOT isnan(lo) AND NOT isnan(hi)
)
SELECT DISTINCT batch_id, line_no, reasons FROM f WHERE len(reasons) > 0
