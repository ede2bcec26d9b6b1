"""DuckDB SQL for the salary analysis queries."""

from paylens.domain import AI_TITLES
from paylens.plans.inputs_sql import CLEAN_REPORTS, SKILL_LIST, TOKENS
from paylens.plans.serving_sql import PROFILE_CTES

_CLEAN_CTE = f"""
clean AS (SELECT *, floor(experience_years)::BIGINT AS whole_years FROM ({CLEAN_REPORTS}))
"""

AI_ROLE_PREMIUM = f"""
WITH {_CLEAN_CTE}
SELECT whole_years,
    count(*) FILTER (is_ai) AS ai_rows, count(*) FILTER (NOT is_ai) AS other_rows,
    avg(salary_lpa) FILTER (is_ai) AS ai_mean_lpa,
    avg(salary_lpa) FILTER (NOT is_ai) AS other_mean_lpa,
    ai_mean_lpa / nullif(other_mean_lpa, 0) AS premium_ratio
FROM (SELECT *, job_title IN {AI_TITLES} AS is_ai FROM clean) GROUP BY whole_years
"""

EXPERIENCE_PAY_CURVE = f"""
WITH {_CLEAN_CTE}
SELECT *, (mean_lpa - lag(mean_lpa) OVER years) / (whole_years - lag(whole_years) OVER years)
    AS growth_lpa
FROM (
    SELECT job_title, whole_years, count(*) AS row_count, avg(salary_lpa) AS mean_lpa,
        median(salary_lpa) AS median_lpa
    FROM clean GROUP BY ALL
)
WINDOW years AS (PARTITION BY job_title ORDER BY whole_years)
"""

CITY_PAY_INDEX = f"""
WITH {_CLEAN_CTE}
SELECT location, count(*) AS row_count,
    100 * avg(salary_inr) / nullif((SELECT avg(salary_inr) FROM clean), 0) AS raw_index,
    100 * sum(salary_inr) / nullif(sum(expected), 0) AS adjusted_index
FROM (SELECT *, avg(salary_inr) OVER (PARTITION BY job_title, whole_years) AS expected FROM clean)
GROUP BY location
"""

EDUCATION_PREMIUM = f"""
WITH {_CLEAN_CTE}
SELECT job_title, education_level, count(*) AS row_count, avg(salary_lpa) AS mean_lpa,
    count(baseline) AS compared_rows,
    if(education_level = 'Bachelor''s', NULL, avg(salary_lpa - baseline)) AS premium_lpa
FROM (
    SELECT *, avg(salary_lpa) FILTER (education_level = 'Bachelor''s')
        OVER (PARTITION BY job_title, whole_years) AS baseline
    FROM clean
)
GROUP BY job_title, education_level
"""

SKILL_PREMIUM = f"""
WITH {_CLEAN_CTE},
flagged AS (
    SELECT *, contains(lower(skills), lower(skill)) AS holds,
        avg(salary_lpa) FILTER (NOT holds) OVER (PARTITION BY skill, job_title, whole_years)
            AS peers_without
    FROM unnest({SKILL_LIST}) AS known(skill) LEFT JOIN clean ON true
)
SELECT skill, count(*) FILTER (holds) AS holder_rows,
    avg(salary_lpa) FILTER (holds) AS mean_with_lpa,
    avg(salary_lpa) FILTER (NOT holds) AS mean_without_lpa,
    avg(salary_lpa - peers_without) FILTER (holds) AS peer_premium_lpa
FROM flagged GROUP BY skill
"""

TREND_BY_TITLE_AND_CITY = f"""
WITH {_CLEAN_CTE},
lines AS (
    SELECT job_title, location, count(DISTINCT experience_years) > 1 AS has_line,
        if(has_line, regr_slope(salary_lpa, experience_years), NULL) AS slope,
        if(has_line, regr_intercept(salary_lpa, experience_years), NULL) AS intercept
    FROM clean GROUP BY job_title, location
)
SELECT job_title, location, count(*) AS row_count, slope, intercept,
    CASE
        WHEN NOT has_line THEN NULL
        WHEN count(DISTINCT salary_lpa) = 1 THEN 1
        ELSE 1 - avg(pow(salary_lpa - intercept - slope * experience_years, 2))
            / var_pop(salary_lpa)
    END AS r2
FROM clean JOIN lines USING (job_title, location)
GROUP BY job_title, location, has_line, slope, intercept
"""

TOP_SKILLS_BY_TITLE = f"""
WITH {_CLEAN_CTE},
per_row AS (
    SELECT row_id, job_title, salary_lpa, token, count(*) AS n
    FROM (SELECT *, unnest({TOKENS}) AS token FROM clean) GROUP BY ALL
)
SELECT job_title,
    (row_number() OVER (PARTITION BY job_title ORDER BY sum(n) DESC, token))::INT AS rank_no,
    token, sum(n)::BIGINT AS mentions, count(*) AS row_count, avg(salary_lpa) AS mean_lpa
FROM per_row GROUP BY job_title, token QUALIFY rank_no <= 10
"""

PROFILE_PEER_PERCENTILE = f"""
WITH {_CLEAN_CTE}, {PROFILE_CTES}
SELECT profile_id, prediction_inr, count(salary_inr) AS peer_rows,
    median(salary_inr) AS peer_median_inr, avg((salary_inr < prediction_inr)::INT) AS share_below
FROM scores LEFT JOIN clean
    ON scores.job_title = clean.job_title AND scores.location = clean.location
    AND floor(scores.experience_years) = whole_years
GROUP BY profile_id, prediction_inr
"""
