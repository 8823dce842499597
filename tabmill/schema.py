"""Column names and fixed lookups of the survey-to-model workflow.

The survey table holds one answer sheet per row: 18 numeric features, three
categorical columns and the regression label ``addiction_level``.  The model
takes the 18 features plus three integer codes derived from the categories.
"""

from __future__ import annotations

LABEL = "addiction_level"

# The 18 numeric survey features, in model input order.
NUMERIC_FEATURES = [
    "age",
    "daily_usage_hours",
    "sleep_hours",
    "academic_performance",
    "social_interactions",
    "exercise_hours",
    "anxiety_level",
    "depression_level",
    "self_esteem",
    "parental_control",
    "screen_time_before_bed",
    "phone_checks_per_day",
    "apps_used_daily",
    "time_on_social_media",
    "time_on_gaming",
    "time_on_education",
    "family_communication",
    "weekend_usage_hours",
]

CATEGORICAL = ["gender", "school_grade", "phone_usage_purpose"]

# Encoded categorical inputs, appended after the numeric features.
CODE_COLUMNS = ["gender_encode", "school_grade_encode", "phone_usage_purpose_encode"]

# The 21 model inputs, in order.
MODEL_INPUTS = NUMERIC_FEATURES + CODE_COLUMNS

# Gender codes: exact match, everything else (null included) gets the fallback.
GENDER_CODES = {"Female": 0, "Male": 1}
GENDER_DEFAULT = 2

# Phone usage purpose codes: exact match, anything else is null.
PURPOSE_CODES = {"Browsing": 0, "Education": 1, "Social Media": 2, "Gaming": 3, "Other": 4}

# Raw CSV header names of an uploaded survey file (source spelling).  "ID"
# becomes response_id; every other name maps to its lower-case column.
CSV_HEADER = [
    "ID",
    "Age",
    "Gender",
    "School_Grade",
    "Daily_Usage_Hours",
    "Sleep_Hours",
    "Academic_Performance",
    "Social_Interactions",
    "Exercise_Hours",
    "Anxiety_Level",
    "Depression_Level",
    "Self_Esteem",
    "Parental_Control",
    "Screen_Time_Before_Bed",
    "Phone_Checks_Per_Day",
    "Apps_Used_Daily",
    "Time_on_Social_Media",
    "Time_on_Gaming",
    "Time_on_Education",
    "Phone_Usage_Purpose",
    "Family_Communication",
    "Weekend_Usage_Hours",
    "Addiction_Level",
]

# Typed columns produced from an uploaded CSV line, in output order.
CSV_STRING_COLUMNS = {"gender", "school_grade", "phone_usage_purpose"}
CSV_OUTPUT_COLUMNS = ["response_id"] + [h.lower() for h in CSV_HEADER[1:]]

# Header names (lower case) that differ from the column they hold.  The uploaded files carry
# each of the last two columns under the other one's name.
CSV_FIELD_NAMES = {
    "response_id": "id",
    "phone_usage_purpose": "time_on_education",
    "time_on_education": "phone_usage_purpose",
}

ALIAS_LATEST = "latest-model"

# The survey table, in column order.
SURVEY_TYPES = {
    "response_id": "bigint",
    "school_id": "bigint",
    "submitted_at": "timestamp",
    "ingested_at": "timestamp",
    "age": "double",
    "gender": "string",
    "school_grade": "string",
    **{c: "double" for c in NUMERIC_FEATURES[1:]},
    "phone_usage_purpose": "string",
    "addiction_level": "double",
    "remarks": "string",
}
SURVEY_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in SURVEY_TYPES.items())
