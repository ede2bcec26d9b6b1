"""DuckDB SQL for the feature engineering queries."""

from paylens.domain import CATEGORICAL_COLUMNS, SKILL_FLAGS
from paylens.plans.inputs_sql import CLEAN_REPORTS, IMPUTED_REPORTS, SKILL_LIST, TOKENS
from paylens.plans.serving_sql import build_validation_sql, build_fill_defaults_sql

_FIELDS = "job_title, experience_years, education_level, location"

_TEXT_FLAGS = ", ".join(
    f"contains(lower(skills), lower('{skill}'))::INT AS {flag}"
    for skill, flag in SKILL_FLAGS.items()
)
_LIST_FLAGS = ", ".join(
    f"if(list_contains(skills, '{skill}'), 1, 0) AS {flag}"
    for skill, flag in SKILL_FLAGS.items()
)

TRAINING_FEATURES = (
    f"SELECT row_id, {_FIELDS}, {_TEXT_FLAGS}, salary_inr FROM ({CLEAN_REPORTS})"
)

PROFILE_FEATURES = f"""
SELECT profile_id, {_FIELDS}, {_LIST_FLAGS} FROM ({build_validation_sql("profiles")}) WHERE is_valid
"""

SKILL_FLAG_MISMATCH = f"""
WITH known AS (SELECT unnest({SKILL_LIST}) AS skill),
holders AS (
    SELECT row_id, skill, {TOKENS} AS tokens, list_contains(tokens, skill) AS is_exact
    FROM ({IMPUTED_REPORTS}) JOIN known ON contains(lower(skills), lower(skill))
),
culprits AS (
    SELECT skill, token, count(DISTINCT row_id) AS n
    FROM (SELECT *, unnest(tokens) AS token FROM holders WHERE NOT is_exact)
    WHERE contains(lower(token), lower(skill))
    GROUP BY skill, token
    QUALIFY row_number() OVER (PARTITION BY skill ORDER BY n DESC, token) = 1
)
SELECT skill, count(row_id) AS substring_rows, count(*) FILTER (is_exact) AS exact_rows,
    count(*) FILTER (NOT is_exact) AS mismatch_rows,
    token AS top_token, coalesce(n, 0) AS top_token_rows
FROM known LEFT JOIN holders USING (skill) LEFT JOIN culprits USING (skill)
GROUP BY skill, token, n
"""

_SEEN_CLASSES = ", ".join(
    f"list_sort(list(DISTINCT {column})) AS {column}s" for column in CATEGORICAL_COLUMNS
)

_ENCODING = f"""
SELECT avg(experience_years) AS mean, {_SEEN_CLASSES},
    if(count(DISTINCT experience_years) > 1, stddev_pop(experience_years), 1) AS deviation
FROM ({CLEAN_REPORTS})
"""

_FEATURE_VECTOR = " || ".join(
    [
        "[coalesce((experience_years - coalesce(mean, 0)) / deviation, 0)]",
        *[
            f"[(seen = {c})::DOUBLE FOR seen IN coalesce({c}s, [])]"
            for c in CATEGORICAL_COLUMNS
        ],
        f"[{', '.join(SKILL_FLAGS.values())}]::DOUBLE[]",
    ]
)

_UNSEEN_CLASS_COUNT = " + ".join(
    f"if(list_contains({column}s, {column}), 0, 1)" for column in CATEGORICAL_COLUMNS
)

ENCODE_TRAINING_ROWS = f"""
SELECT row_id, {_FEATURE_VECTOR} AS features, salary_inr FROM ({TRAINING_FEATURES}), ({_ENCODING})
"""

ENCODE_PROFILES = f"""
SELECT profile_id, {_FEATURE_VECTOR} AS features, {_UNSEEN_CLASS_COUNT} AS unseen_classes
FROM (SELECT *, {_LIST_FLAGS} FROM ({build_fill_defaults_sql("profiles")})), ({_ENCODING})
"""
