"""Burnout index: three dimensions, a score in [0, 1] and its category.

The dimensions follow the Maslach burnout inventory's structure, rebuilt from
survey answers that are min-max scaled over the table:

* emotional exhaustion = mean of hours worked and reversed sleep quality
* depersonalisation    = mean of social isolation and reversed work-life balance
* reduced accomplishment = reversed productivity change

The score is the mean of the three dimensions and is relative to the fitted
minimum and maximum of each answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylab.functions.codes import ordinal
from surveylab.models.scalers import MinMaxColumns, MinMaxColumnsModel
from surveylab.schemas import PRODUCTIVITY_CODES, SLEEP_CODES

# (dimension, [(scaled item, reversed?)]) -- a dimension is the mean of its items.
DIMENSIONS = [
    ("Emotional_Exhaustion", [("Hours_Worked_Per_Week_norm", False), ("Sleep_Quality_norm", True)]),
    ("Depersonalization", [("Social_Isolation_Rating_norm", False),
                           ("Work_Life_Balance_Rating_norm", True)]),
    ("Reduced_Personal_Accomplishment", [("Productivity_Change_norm", True)]),
]
SCALED_INPUTS = ["Hours_Worked_Per_Week", "Sleep_Quality_Encoded", "Social_Isolation_Rating",
                 "Work_Life_Balance_Rating", "Productivity_Change_Encoded"]
SCALED_OUTPUTS = ["Hours_Worked_Per_Week_norm", "Sleep_Quality_norm", "Social_Isolation_Rating_norm",
                  "Work_Life_Balance_Rating_norm", "Productivity_Change_norm"]
DIMENSION_NAMES = [d for d, _ in DIMENSIONS]

# Category edges of the burnout score: Low [0, 0.33], Moderate (0.33, 0.67], High (0.67, 1].
CATEGORY_EDGES = [0.0, 0.33, 0.67, 1.0]
CATEGORY_LABELS = ["Low", "Moderate", "High"]


def encode_answers(df: DataFrame) -> DataFrame:
    """Ordinal codes of sleep quality and productivity change."""
    return df.withColumns({
        "Sleep_Quality_Encoded": ordinal(F.col("Sleep_Quality"), SLEEP_CODES),
        "Productivity_Change_Encoded": ordinal(F.col("Productivity_Change"), PRODUCTIVITY_CODES),
    })


def _mean(items: list[tuple[str, bool]]) -> Column:
    terms = [(F.lit(1.0) - F.col(c)) if rev else F.col(c) for c, rev in items]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total / F.lit(float(len(terms))) if len(terms) > 1 else total


def category(score: Column, edges=CATEGORY_EDGES, labels=CATEGORY_LABELS) -> Column:
    """Right-closed bins with the lowest edge included; outside or null gives null."""
    expr = F.when((score >= F.lit(edges[0])) & (score <= F.lit(edges[1])), F.lit(labels[0]))
    for i in range(1, len(labels)):
        expr = expr.when((score > F.lit(edges[i])) & (score <= F.lit(edges[i + 1])), F.lit(labels[i]))
    return expr


def fit_scaler(df: DataFrame) -> MinMaxColumnsModel:
    """Minimum and maximum of the five scaled answers; repeated rows don't change them."""
    return MinMaxColumns(inputCols=SCALED_INPUTS, outputCols=SCALED_OUTPUTS).fit(encode_answers(df))


def add_burnout(df: DataFrame, scaler=None) -> DataFrame:
    """Add codes, scaled answers, the three dimensions, Burnout_Score and Burnout_Category.

    ``scaler`` is a fitted :class:`MinMaxColumnsModel`; by default it is fitted
    on ``df`` itself (one aggregate of five minima and maxima).
    """
    scaled = (scaler or fit_scaler(df)).transform(encode_answers(df))
    dims = {name: _mean(items) for name, items in DIMENSIONS}
    scored = scaled.withColumns(dims)
    score = (F.col(DIMENSION_NAMES[0]) + F.col(DIMENSION_NAMES[1]) + F.col(DIMENSION_NAMES[2])) / F.lit(3.0)
    scored = scored.withColumn("Burnout_Score", score)
    return scored.withColumn("Burnout_Category", category(F.col("Burnout_Score")))
