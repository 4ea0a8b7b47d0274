"""Reporting operators: lookups, rollups, latest answers, changes, lags and approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylab.functions.times import MICROS_PER_DAY, seconds_between, utc_date
from surveylab.operators.common import broadcast_if_small


def enrich(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join a small documented lookup table on ``key`` (checked, then broadcast)."""
    return df.join(broadcast_if_small(lookup), key, "left")


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The row with the largest ``order`` tuple per ``key``, as one partial aggregate (no window)."""
    others = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*others), F.struct(*order))
    return df.groupBy(key).agg(best.alias("_w")).select(key, "_w.*")


def latest_answers(df: DataFrame) -> DataFrame:
    """Latest answer per employee: latest submitted_at, ties to the larger response_id."""
    return latest_per_key(df, "Employee_ID", ["submitted_at", "response_id"])


def role_report(burnout_rows: DataFrame, role_risk: DataFrame) -> DataFrame:
    """Per documented role: risk, answers, share of high stress and mean burnout."""
    stats = burnout_rows.where(F.col("Job_Role").isNotNull()).groupBy("Job_Role").agg(
        F.count(F.lit(1)).alias("n"), F.count("Stress_Level").alias("n_stress"),
        F.count_if(F.col("Stress_Level") == "High").alias("n_high"), F.avg("Burnout_Score").alias("mean_burnout"))
    return (role_risk.select("Job_Role", "risk").join(stats, "Job_Role", "left")
            .select("Job_Role", "risk", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.when(F.col("n_stress") > 0, F.col("n_high") / F.col("n_stress")).alias("share_high_stress"),
                    "mean_burnout"))


# Names of the grouping levels of the stress rollup.
ROLLUP_LEVELS = {0: "role_industry", 1: "role", 2: "industry", 3: "all"}


def stress_rollup(burnout_rows: DataFrame) -> DataFrame:
    """Counts and mean burnout by role and industry, with subtotals and a grand total (one cube)."""
    cube = burnout_rows.cube("Job_Role", "Industry").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("Stress_Level") == "High").alias("n_high"), F.avg("Burnout_Score").alias("mean_burnout"))
    level = F.element_at(F.create_map(*[x for k, v in ROLLUP_LEVELS.items() for x in (F.lit(k), F.lit(v))]),
                         F.col("gid").cast("int"))
    return cube.select(level.alias("level"), "Job_Role", "Industry", F.col("n").cast("long"),
                       F.col("n_high").cast("long"), (F.col("n_high") / F.col("n")).alias("share_high"), "mean_burnout")


def org_dashboard(latest_rows: DataFrame) -> DataFrame:
    """Per organisation: employees, burnout, high-burnout and high-stress shares, balance, remote share."""
    def share(cond, base):
        return F.when(F.count(base) > 0, F.count_if(cond) / F.count(base))
    return latest_rows.groupBy("org_id").agg(
        F.countDistinct("Employee_ID").alias("employees"), F.avg("Burnout_Score").alias("mean_burnout"),
        share(F.col("Burnout_Category") == "High", F.col("Burnout_Score")).alias("share_high_burnout"),
        share(F.col("Stress_Level") == "High", F.col("Stress_Level")).alias("share_high_stress"),
        F.avg("Work_Life_Balance_Rating").alias("mean_balance"),
        share(F.col("Work_Location") == "Remote", F.col("Work_Location")).alias("share_remote"))


def consecutive_changes(df: DataFrame) -> DataFrame:
    """Per employee, the change from the previous answer (by submitted_at, then response_id)."""
    w = Window.partitionBy("Employee_ID").orderBy("submitted_at", "response_id")
    prev = df.select("Employee_ID", "response_id", "submitted_at", "Stress_Level", "Work_Life_Balance_Rating",
                     F.lag("response_id").over(w).alias("previous_response_id"),
                     F.lag("submitted_at").over(w).alias("prev_at"), F.lag("Stress_Level").over(w).alias("stress_from"),
                     F.lag("Work_Life_Balance_Rating").over(w).alias("prev_balance"))
    days = F.floor((F.unix_micros("submitted_at") - F.unix_micros("prev_at")) / F.lit(MICROS_PER_DAY)).cast("long")
    return prev.where(F.col("previous_response_id").isNotNull()).select(
        "Employee_ID", "response_id", "previous_response_id", days.alias("days_between"), "stress_from",
        F.col("Stress_Level").alias("stress_to"),
        (F.col("Work_Life_Balance_Rating") - F.col("prev_balance")).alias("balance_change"))


def arrival_lags(df: DataFrame, source: str) -> DataFrame:
    """Per submission day: n, rows over a day late, median, 95th percentile and maximum lag in seconds."""
    lag = seconds_between(F.col("submitted_at"), F.col("received_at"))
    late = F.unix_micros("received_at") - F.unix_micros("submitted_at") > MICROS_PER_DAY
    rows = df.select(utc_date(F.col("submitted_at")).alias("day"), lag.alias("lag"), late.alias("late"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("late").alias("n_late"),
        F.percentile(F.col("lag").cast("double"), F.lit(0.5)).alias("median_lag"),
        F.percentile(F.col("lag").cast("double"), F.lit(0.95)).alias("p95_lag"),
        F.max("lag").alias("max_lag")).select(F.lit(source).alias("source"), "*")


def approx_distinct(df: DataFrame, groups: list[str], value: str, lg_k: int = 14) -> DataFrame:
    """Distinct counts per group from one HyperLogLog sketch each; ``lg_k`` sets its size and accuracy."""
    sketch = F.hll_sketch_agg(F.col(value), F.lit(lg_k))
    return df.groupBy(*groups).agg(F.hll_sketch_estimate(sketch).cast("long").alias("approx_value"))


def approx_quantiles(df: DataFrame, group: str, value: str, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Per group: exact n and Greenwald-Khanna quantile estimates (observed values)."""
    q = F.percentile_approx(F.col(value), F.array(*[F.lit(p) for p in probs]), accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(group, F.col("n").cast("long"),
                      *[F.col("q")[i].alias(f"q{int(round(p * 100))}") for i, p in enumerate(probs)])


def known_share(requests: DataFrame, known_ids: DataFrame, by: str, key: str) -> DataFrame:
    """Per ``by``: requests, known (``key`` in ``known_ids``), unknown and the known share."""
    ids = known_ids.select(key).distinct().withColumn("_known", F.lit(True))
    tagged = requests.join(ids, key, "left")
    counts = tagged.groupBy(by).agg(F.count(F.lit(1)).alias("requests"),
                                    F.count_if(F.col("_known").isNotNull()).alias("known"))
    return counts.select(by, F.col("requests").cast("long"), F.col("known").cast("long"),
                         (F.col("requests") - F.col("known")).cast("long").alias("unknown"),
                         (F.col("known") / F.col("requests")).alias("share_known"))


