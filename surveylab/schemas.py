"""Declared schemas of the survey tables and their known answer levels."""

from __future__ import annotations

from pyspark.sql import types as T

L, S, TS, B, D = T.LongType(), T.StringType(), T.TimestampType(), T.BooleanType(), T.DoubleType()


def _struct(fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


WELLBEING_FIELDS = [
    ("response_id", L), ("Employee_ID", S), ("org_id", L), ("submitted_at", TS),
    ("received_at", TS), ("Age", L), ("Gender", S), ("Job_Role", S), ("Industry", S),
    ("Years_of_Experience", L), ("Work_Location", S), ("Hours_Worked_Per_Week", L),
    ("Number_of_Virtual_Meetings", L), ("Work_Life_Balance_Rating", L), ("Stress_Level", S),
    ("Mental_Health_Condition", S), ("Access_to_Mental_Health_Resources", S),
    ("Productivity_Change", S), ("Social_Isolation_Rating", L),
    ("Satisfaction_with_Remote_Work", S), ("Company_Support_for_Remote_Work", L),
    ("Physical_Activity", S), ("Sleep_Quality", S), ("Region", S), ("comment", S),
]
WELLBEING = _struct(WELLBEING_FIELDS)

REMOTE_FIELDS = [
    ("record_id", L), ("Employee_ID", S), ("Name", S), ("org_id", L), ("submitted_at", TS),
    ("received_at", TS), ("Age", L), ("Gender", S), ("Country", S), ("Job_Role", S),
    ("Work_Mode", S), ("Hours_Per_Week", L), ("Burnout_Score", L),
    ("Work_Life_Balance_Rating", L), ("Stress_Level", L), ("Mental_Health_Status", S),
    ("Exercise_Frequency", S), ("Internet_Issues_Frequency", S),
    ("Has_Access_To_Therapist", B), ("Willing_To_Return_Onsite", B),
]
REMOTE = _struct(REMOTE_FIELDS)

# The questionnaire answers carried by a scoring request (the remote-worker
# answers without ids, times and the label).
REQUEST_FEATURE_FIELDS = [f for f in REMOTE_FIELDS if f[0] not in (
    "record_id", "Employee_ID", "Name", "org_id", "submitted_at", "received_at",
    "Willing_To_Return_Onsite")]
SCORING_REQUESTS = T.StructType([
    T.StructField("request_id", L), T.StructField("sent_at", TS),
    T.StructField("received_at", TS), T.StructField("Employee_ID", S),
    T.StructField("org_id", L), T.StructField("client", S),
    T.StructField("features", _struct(REQUEST_FEATURE_FIELDS)),
])

PREDICTION_LOG = T.StructType([
    T.StructField("run_id", L), T.StructField("task", S), T.StructField("model_name", S),
    T.StructField("fold", L), T.StructField("example_id", L), T.StructField("actual", L),
    T.StructField("predicted", L), T.StructField("score", D),
    T.StructField("probability", T.ArrayType(D)),
])

ROLE_RISK = T.StructType([
    T.StructField("Job_Role", S), T.StructField("characteristics", S),
    T.StructField("variables", T.ArrayType(S)), T.StructField("risk", S),
])
INDUSTRY_RISK = T.StructType([
    T.StructField("Industry", S), T.StructField("characteristics", S),
    T.StructField("variables", T.ArrayType(S)), T.StructField("pattern", S),
])

TABLES = {
    "wellbeing_responses": WELLBEING,
    "remote_worker_survey": REMOTE,
    "scoring_requests": SCORING_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "role_risk": ROLE_RISK,
    "industry_risk": INDUSTRY_RISK,
}

# Columns every row of a table must carry (never null by the export's promise).
REQUIRED = {
    "wellbeing_responses": ["response_id", "Employee_ID", "org_id", "submitted_at", "received_at"],
    "remote_worker_survey": ["record_id", "Employee_ID", "Name", "org_id", "submitted_at",
                             "received_at", "Willing_To_Return_Onsite"],
    "scoring_requests": ["request_id", "Employee_ID", "org_id", "client", "sent_at", "received_at"],
    "prediction_log": ["run_id", "task", "model_name", "fold", "example_id", "actual", "predicted"],
    "role_risk": ["Job_Role", "characteristics", "variables", "risk"],
    "industry_risk": ["Industry", "characteristics", "variables", "pattern"],
}

# Missing-value tokens, the default list of pandas' CSV reader.
MISSING_TOKENS = [
    "", "None", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Canonical spellings of answers with a known set of levels.
JOB_ROLES = ["Data Scientist", "Designer", "HR", "Marketing", "Project Manager", "Sales",
             "Software Engineer"]
INDUSTRIES = ["Consulting", "Education", "Finance", "Healthcare", "IT", "Manufacturing", "Retail"]
WELLBEING_LEVELS = {
    "Job_Role": JOB_ROLES,
    "Industry": INDUSTRIES,
    "Work_Location": ["Remote", "Hybrid", "Onsite"],
    "Sleep_Quality": ["Poor", "Average", "Good"],
    "Productivity_Change": ["Decrease", "No Change", "Increase"],
    "Stress_Level": ["Low", "Medium", "High"],
}
REMOTE_LEVELS = {
    "Gender": ["Female", "Male", "Other"],
    "Job_Role": JOB_ROLES,
    "Work_Mode": ["Remote", "Hybrid"],
    "Mental_Health_Status": ["Poor", "Moderate", "Good"],
    "Exercise_Frequency": ["Never", "Rarely", "2-3x/Week", "Daily"],
    "Internet_Issues_Frequency": ["Never", "Sometimes", "Often"],
}

# Ordinal codes of ordered answers.
SLEEP_CODES = {"Poor": 1, "Average": 2, "Good": 3}
PRODUCTIVITY_CODES = {"Decrease": 1, "No Change": 2, "Increase": 3}
STATUS_CODES = {"Poor": 0, "Moderate": 1, "Good": 2}
EXERCISE_CODES = {"Never": 0, "Rarely": 1, "2-3x/Week": 2, "Daily": 3}
INTERNET_CODES = {"Never": 0, "Sometimes": 1, "Often": 2}

# The integer answers and the text answers of the well-being survey.
WELLBEING_NUMERIC = ["Age", "Years_of_Experience", "Hours_Worked_Per_Week",
                     "Number_of_Virtual_Meetings", "Work_Life_Balance_Rating",
                     "Social_Isolation_Rating", "Company_Support_for_Remote_Work"]
WELLBEING_TEXT = ["Gender", "Job_Role", "Industry", "Work_Location", "Stress_Level",
                  "Mental_Health_Condition", "Access_to_Mental_Health_Resources",
                  "Productivity_Change", "Satisfaction_with_Remote_Work", "Physical_Activity",
                  "Sleep_Quality", "Region"]
