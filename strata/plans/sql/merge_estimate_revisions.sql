WITH l AS (SELECT DISTINCT ON (batch_id, line_no) * FROM estimate_rows),
r AS (SELECT *, row_number() OVER (PARTITION BY YEAR, LocationAbbr, SubMeasureID, Data_Value_Type, StratificationID1, StratificationID2, StratificationID3, StratificationID4 ORDER BY loaded_at DESC, batch_id DESC, line_no DESC) AS rn,
             count(*) OVER (PARTITION BY YEAR, LocationAbbr, SubMeasureID, Data_Value_Type, StratificationID1, StratificationID2, StratificationID3, StratificationID4) AS n_versions FROM l)
SELECT YEAR, LocationAbbr, SubMeasureID, Data_Value_Type, StratificationID1, StratificationID2, StratificationID3, StratificationID4, batch_id, line_no, loaded_at, Data_Value, Sample_Size, CAST(n_versions AS BIGINT) AS n_versions FROM r WHERE rn = 1
