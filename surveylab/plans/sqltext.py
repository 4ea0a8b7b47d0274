"""Builders of DuckDB SQL text used as reference statements beside the jobs.

They write the same cleaning rules as the Spark expressions, so a reference
statement can start from the raw tables.
"""

from __future__ import annotations

from surveylab import schemas


def sql_str(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def clean_expr(col: str) -> str:
    stripped = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    tokens = ", ".join(sql_str(t) for t in schemas.MISSING_TOKENS)
    return f"(CASE WHEN {stripped} IN ({tokens}) THEN NULL ELSE {stripped} END)"


def canonical_expr(col: str, levels: list[str]) -> str:
    whens = " ".join(f"WHEN {sql_str(lv.lower())} THEN {sql_str(lv)}" for lv in levels)
    return f"(CASE lower({clean_expr(col)}) {whens} ELSE NULL END)"


def title_expr(col: str) -> str:
    c = clean_expr(col)
    return f"(upper(substr({c}, 1, 1)) || lower(substr({c}, 2)))"


def clean_select(fields, levels: dict[str, list[str]], title=()) -> str:
    parts = []
    for name, kind in fields:
        if kind.simpleString() != "string":
            parts.append(name)
        elif name in levels:
            parts.append(f"{canonical_expr(name, levels[name])} AS {name}")
        elif name in title:
            parts.append(f"{title_expr(name)} AS {name}")
        else:
            parts.append(f"{clean_expr(name)} AS {name}")
    return ", ".join(parts)


CLEAN_WELLBEING_CTE = (
    "clean AS (SELECT " + clean_select(schemas.WELLBEING_FIELDS, schemas.WELLBEING_LEVELS)
    + " FROM (SELECT DISTINCT ON (response_id) * FROM wellbeing_responses))"
)

CLEAN_REMOTE_CTE = (
    "clean_remote AS (SELECT " + clean_select(schemas.REMOTE_FIELDS, schemas.REMOTE_LEVELS, ("Country",))
    + " FROM (SELECT DISTINCT ON (record_id) * FROM remote_worker_survey))"
)


def _norm(col: str) -> str:
    return (f"(CASE WHEN max({col}) OVER () > min({col}) OVER () THEN "
            f"({col} - min({col}) OVER ()) / (max({col}) OVER () - min({col}) OVER ()) "
            f"ELSE ({col} - min({col}) OVER ()) / 1.0::DOUBLE END)")


BURNOUT_CTE = (
    CLEAN_WELLBEING_CTE + ", coded AS (SELECT *, "
    "CAST(CASE Sleep_Quality WHEN 'Poor' THEN 1 WHEN 'Average' THEN 2 WHEN 'Good' THEN 3 END AS DOUBLE) AS sleep_code, "
    "CAST(CASE Productivity_Change WHEN 'Decrease' THEN 1 WHEN 'No Change' THEN 2 WHEN 'Increase' THEN 3 END AS DOUBLE) AS prod_code, "
    "CAST(Hours_Worked_Per_Week AS DOUBLE) AS hours_d, CAST(Social_Isolation_Rating AS DOUBLE) AS iso_d, "
    "CAST(Work_Life_Balance_Rating AS DOUBLE) AS wlb_d FROM clean), "
    "normed AS (SELECT *, " + _norm("hours_d") + " AS hours_n, " + _norm("sleep_code") + " AS sleep_n, "
    + _norm("iso_d") + " AS iso_n, " + _norm("wlb_d") + " AS wlb_n, " + _norm("prod_code") + " AS prod_n FROM coded), "
    "dims AS (SELECT *, (hours_n + (1.0::DOUBLE - sleep_n)) / 2.0::DOUBLE AS Emotional_Exhaustion, "
    "(iso_n + (1.0::DOUBLE - wlb_n)) / 2.0::DOUBLE AS Depersonalization, 1.0::DOUBLE - prod_n AS Reduced_Personal_Accomplishment FROM normed), "
    "burnout AS (SELECT *, (Emotional_Exhaustion + Depersonalization + Reduced_Personal_Accomplishment) / 3.0::DOUBLE AS Burnout_Score FROM dims), "
    "scored AS (SELECT *, CASE WHEN Burnout_Score >= 0.0::DOUBLE AND Burnout_Score <= 0.33::DOUBLE THEN 'Low' "
    "WHEN Burnout_Score > 0.33::DOUBLE AND Burnout_Score <= 0.67::DOUBLE THEN 'Moderate' "
    "WHEN Burnout_Score > 0.67::DOUBLE AND Burnout_Score <= 1.0::DOUBLE THEN 'High' END AS Burnout_Category FROM burnout)"
)
