"""Names of the survey layout and of the keys the jobs group on."""

from __future__ import annotations

# The 31 fields of a survey CSV line, in positional order. Field 23 is the topic-type
# code; it is named TopicTypeId so that every column name is distinct.
SURVEY_COLUMNS = [
    "YEAR", "LocationAbbr", "LocationDesc", "TopicType", "TopicDesc", "MeasureDesc",
    "DataSource", "Response", "Data_Value_Unit", "Data_Value_Type", "Data_Value",
    "Data_Value_Footnote_Symbol", "Data_Value_Footnote", "Data_Value_Std_Err",
    "Low_Confidence_Limit", "High_Confidence_Limit", "Sample_Size", "Gender", "Race",
    "Age", "Education", "GeoLocation", "TopicTypeId", "TopicId", "MeasureId",
    "StratificationID1", "StratificationID2", "StratificationID3", "StratificationID4",
    "SubMeasureID", "DisplayOrder",
]
N_FIELDS = len(SURVEY_COLUMNS)

# Load lineage carried by the landing table in front of the survey fields.
LINEAGE_COLUMNS = ["batch_id", "line_no", "loaded_at"]
ESTIMATE_COLUMNS = LINEAGE_COLUMNS + SURVEY_COLUMNS

# One delivered line: rows equal in these columns are copies of each other.
LINE_KEY = ["batch_id", "line_no"]

# One published estimate; revisions share it and differ in their load lineage.
ESTIMATE_KEY = [
    "YEAR", "LocationAbbr", "SubMeasureID", "Data_Value_Type",
    "StratificationID1", "StratificationID2", "StratificationID3", "StratificationID4",
]

# Version order of an estimate: later loads supersede earlier ones.
VERSION_ORDER = ["loaded_at", "batch_id", "line_no"]

VALUE = "Data_Value"
SIZE = "Sample_Size"
STATE = "LocationDesc"
AGE = "Age"
GENDER = "Gender"

# The gender labels the survey report counts, in report order.
REPORT_GENDERS = ["Male", "Female", "Overall"]

# Stratification dimensions: the label column, its code column and its code-book category.
STRATA = [
    ("Gender", "StratificationID1"),
    ("Age", "StratificationID2"),
    ("Race", "StratificationID3"),
    ("Education", "StratificationID4"),
]

USAGE = "Weighted_Average_Tobacco_Use"
