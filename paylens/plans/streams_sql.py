"""DuckDB SQL for the expected output of the streaming jobs after processing all input."""

from paylens.plans.cleaning_sql import MERGE_SALARY_SUBMISSIONS
from paylens.plans.ingestion_sql import PARSED_LINES
from paylens.plans.inputs_sql import (
    DEPLOYED_MODEL,
    REPORT_COLUMNS,
    TOKENS,
    build_cleaning_sql,
    filled,
)
from paylens.plans.monitoring_sql import build_report_predictions_sql
from paylens.plans.serving_sql import SCORE_PROFILES, build_advice_ctes

_REQUEST_TABLES = f"""
requests AS (SELECT DISTINCT * FROM profile_requests), {build_advice_ctes("requests", "request_id")}
"""

STREAM_INGEST_CSV_FILES = f"""
SELECT file_id, count(*) - count(reason) AS loaded_rows, count(reason) AS rejected_lines,
    count(salary_inr) FILTER (reason IS NULL) AS labelled_rows,
    avg(salary_inr) FILTER (reason IS NULL) AS mean_salary_inr
FROM ({PARSED_LINES}) GROUP BY file_id
"""

STREAM_CLEAN_SUBMISSIONS = f"""
SELECT DISTINCT submission_id, row_id, submitted_at, {REPORT_COLUMNS}
FROM ({build_cleaning_sql("salary_submissions", fitted_on="salary_raw")})
"""

STREAM_CITY_SALARY_MEANS = f"""
WITH merged AS ({MERGE_SALARY_SUBMISSIONS})
SELECT location, count(*) AS row_count, avg(salary_lpa) AS mean_lpa
FROM ({build_cleaning_sql("merged", fitted_on="salary_raw")}) GROUP BY location
"""

STREAM_SKILL_TOKEN_COUNTS = f"""
WITH merged AS ({MERGE_SALARY_SUBMISSIONS})
SELECT token, count(*) AS mentions
FROM (SELECT unnest({TOKENS}) AS token FROM ({filled("merged")})) GROUP BY token
"""

STREAM_DAILY_MODEL_ERROR = f"""
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS report_date, count(*) AS row_count,
    avg(residual_inr) AS mean_residual, avg(abs(residual_inr)) AS mae,
    sqrt(avg(pow(residual_inr, 2))) AS rmse, mae / nullif(stated_mae, 0) AS mae_ratio
FROM ({build_report_predictions_sql(STREAM_CLEAN_SUBMISSIONS, DEPLOYED_MODEL, "submission_id, submitted_at")})
GROUP BY report_date, stated_mae
"""

STREAM_SCORE_REQUESTS = f"""
WITH {_REQUEST_TABLES}
SELECT request_id, profile_id, requested_at, prediction_inr, low_inr, high_inr, top_skills,
    top_gains_inr
FROM advice
"""

STREAM_LATEST_SCORES = f"""
WITH saved AS ({SCORE_PROFILES}), {_REQUEST_TABLES}
SELECT profile_id, request_id, requested_at, prediction_inr,
    count(request_id) OVER (PARTITION BY profile_id) AS request_count
FROM (SELECT * FROM saved UNION ALL BY NAME SELECT * FROM scores WHERE profile_id IS NOT NULL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY profile_id ORDER BY requested_at DESC NULLS LAST, request_id DESC
)
"""

STREAM_HOURLY_SERVING_STATS = f"""
WITH {_REQUEST_TABLES}
SELECT to_timestamp(floor(epoch(requests.requested_at) / 3600) * 3600) AS hour_start,
    count(*) AS request_count, count(*) - count(raw_inr) AS invalid_count,
    count(*) FILTER (raw_inr < 300000) AS floored_count, avg(prediction_inr) AS mean_prediction_inr
FROM requests LEFT JOIN scores USING (request_id) GROUP BY hour_start
"""
