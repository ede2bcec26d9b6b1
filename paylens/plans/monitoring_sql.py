"""DuckDB SQL for the model monitoring queries."""

from paylens.domain import SKILL_FLAGS
from paylens.plans.inputs_sql import (
    CLEAN_REPORTS,
    DEPLOYED_MODEL,
    SKILL_LIST,
    build_unpivot_sql,
    build_cleaning_sql,
    build_leaf_values_sql,
)
from paylens.plans.serving_sql import PROFILE_CTES, predicted

_SKILL_IN_TEXT = (
    f"{{skill}} IN {SKILL_LIST} AND contains(lower(skills), lower({{skill}}))"
)

_ERROR_METRICS = """
avg(abs(residual_inr)) AS mae, sqrt(avg(pow(residual_inr, 2))) AS rmse,
CASE
    WHEN count(*) = 1 THEN NULL
    WHEN count(DISTINCT salary_inr) = 1 THEN (rmse = 0)::DOUBLE
    ELSE 1 - avg(pow(residual_inr, 2)) / var_pop(salary_inr)
END AS r2
"""


def build_report_predictions_sql(
    reports_sql: str, models_table: str, keys: str = "row_id"
) -> str:
    """Build SQL that computes the prediction and residual for each cleaned report and model."""
    return f"""
    SELECT {keys}, job_title, location, education_level, salary_inr,
        model_id, model_name, mae AS stated_mae,
        any_value(intercept) + coalesce(sum(leaf), 0) AS prediction_inr,
        salary_inr - prediction_inr AS residual_inr
    FROM ({build_leaf_values_sql(f"FROM ({reports_sql}), {models_table}", _SKILL_IN_TEXT)})
    GROUP BY {keys}, job_title, location, education_level, salary_inr, model_id, model_name, mae
    """


_DEPLOYED_PREDICTIONS = build_report_predictions_sql(CLEAN_REPORTS, DEPLOYED_MODEL)

PREDICT_REPORTED_SALARIES = f"""
SELECT row_id, salary_inr, prediction_inr, residual_inr FROM ({_DEPLOYED_PREDICTIONS})
"""

STORED_MODEL_METRICS = f"""
SELECT *, row_number() OVER (ORDER BY r2 DESC NULLS LAST, model_id) = 1 AS is_best
FROM (
    SELECT model_id, model_name, count(*) AS row_count, {_ERROR_METRICS}
    FROM ({build_report_predictions_sql(CLEAN_REPORTS, "model_metadata")}) GROUP BY model_id, model_name
)
"""

MODEL_ERRORS_BY_CLASS = f"""
SELECT column_name, class_name, count(*) AS row_count, avg(residual_inr) AS mean_residual,
    {_ERROR_METRICS},
    avg((abs(salary_inr - greatest(prediction_inr, 300000)) <= stated_mae)::INT) AS range_coverage
FROM ({build_unpivot_sql(_DEPLOYED_PREDICTIONS)}) GROUP BY column_name, class_name
"""

STORED_MODEL_LOSS_BY_ROUND = f"""
SELECT model_id, round_no, sqrt(avg(pow(salary_inr - so_far, 2))) AS rmse
FROM (
    SELECT model_id, round_no, salary_inr,
        intercept + sum(leaf) OVER (PARTITION BY model_id, row_id ORDER BY round_no) AS so_far
    FROM ({build_leaf_values_sql(f"FROM ({CLEAN_REPORTS}), model_metadata", _SKILL_IN_TEXT)})
    WHERE round_no IS NOT NULL
)
GROUP BY model_id, round_no
"""

_PROFILES_WITH_PREVIOUS_MODEL = """
SELECT valid.* REPLACE (previous.model_id AS model_id, previous.intercept AS intercept),
    previous.mae AS old_mae
FROM valid, (SELECT * FROM model_metadata ORDER BY model_id DESC LIMIT 1 OFFSET 1) AS previous
"""

MODEL_RELEASE_SHIFT = f"""
WITH {PROFILE_CTES}
SELECT job_title, location, count(*) AS profile_count, avg(shift) AS mean_shift_inr,
    max(abs(shift)) AS max_abs_shift_inr, count(*) FILTER (abs(shift) > old_mae) AS beyond_old_range
FROM (
    SELECT job_title, location, old_mae, scores.prediction_inr - earlier.prediction_inr AS shift
    FROM scores
    JOIN ({predicted(_PROFILES_WITH_PREVIOUS_MODEL, "profile_id, old_mae")}) AS earlier USING (profile_id)
)
GROUP BY job_title, location
"""

_NUMERIC_EXPRESSIONS = {
    "experience_years": "experience_years",
    "salary_inr": "salary_inr",
} | {
    flag: f"contains(lower(skills), '{skill.lower()}')::DOUBLE"
    for skill, flag in SKILL_FLAGS.items()
}

SUBMISSION_DRIFT_REPORT = f"""
WITH sides AS (
    SELECT false AS is_new, * FROM ({CLEAN_REPORTS})
    UNION ALL BY NAME
    SELECT DISTINCT true AS is_new, * FROM ({build_cleaning_sql("salary_submissions", fitted_on="salary_raw")})
),
sizes AS (
    SELECT count(*) - count(submission_id) AS old_rows, count(submission_id) AS new_rows FROM sides
),
numbers AS (
    SELECT is_new, unnest({list(_NUMERIC_EXPRESSIONS)}) AS column_name,
        unnest([{", ".join(_NUMERIC_EXPRESSIONS.values())}]) AS number
    FROM sides
),
steps AS (
    SELECT *, sum((NOT is_new)::INT) OVER up_to / nullif(sum((NOT is_new)::INT) OVER whole, 0)
        - sum(is_new::INT) OVER up_to / nullif(sum(is_new::INT) OVER whole, 0) AS gap
    FROM numbers WHERE number IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY number)
),
classes AS (
    SELECT column_name, sum((NOT is_new)::INT) / nullif(old_rows, 0)
        - sum(is_new::INT) / nullif(new_rows, 0) AS gap
    FROM ({build_unpivot_sql("FROM sides")}), sizes GROUP BY column_name, class_name, old_rows, new_rows
),
measured AS (
    SELECT column_name, avg(number) FILTER (NOT is_new) AS old_mean,
        avg(number) FILTER (is_new) AS new_mean, max(abs(gap)) AS distance
    FROM steps GROUP BY column_name
    UNION ALL BY NAME
    SELECT column_name, sum(abs(gap)) / 2 AS distance FROM classes GROUP BY column_name
)
SELECT column_name, old_rows, new_rows, old_mean, new_mean, distance
FROM (SELECT unnest({["job_title", "location", "education_level", *_NUMERIC_EXPRESSIONS]}) AS column_name)
LEFT JOIN measured USING (column_name), sizes
"""

MODEL_SUMMARY = """
SELECT model_id, model_name, model_id = max(model_id) OVER () AS is_deployed,
    mae / 100000 AS mae_lpa, format('₹ {:,.2f} (~{:.2f} LPA)', mae, mae_lpa) AS mae_text,
    format('{:.4f}', r2) AS r2_text
FROM model_metadata
"""
