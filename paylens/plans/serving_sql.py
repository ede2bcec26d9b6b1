"""DuckDB SQL for the profile scoring and recommendation queries."""

from paylens.plans.inputs_sql import DEPLOYED_MODEL, build_leaf_values_sql


def build_fill_defaults_sql(table: str) -> str:
    """Build SQL that fills missing form fields with defaults and lists the defaulted fields."""
    return f"""
    SELECT form.* REPLACE (
        coalesce(job_title, 'Data Scientist') AS job_title,
        if(NOT isnan(experience_years), experience_years, 3) AS experience_years,
        coalesce(education_level, 'Bachelor''s') AS education_level,
        coalesce(location, 'Bangalore') AS location,
        coalesce(skills, ['Python', 'SQL']) AS skills
    ), list_filter([
        if(form.job_title IS NULL, 'job_title', NULL),
        if(NOT isnan(form.experience_years), NULL, 'experience_years'),
        if(form.education_level IS NULL, 'education_level', NULL),
        if(form.location IS NULL, 'location', NULL),
        if(form.skills IS NULL, 'skills', NULL)
    ], lambda name: name IS NOT NULL) AS defaulted
    FROM {table} AS form
    """


def build_validation_sql(table: str) -> str:
    """Build SQL that joins each form to the deployed model's metadata and lists invalid fields."""
    return f"""
    SELECT *, list_filter([
        if(list_contains(job_titles, job_title), NULL, 'job_title'),
        if(list_contains(range(41)::DOUBLE[], experience_years * 2), NULL, 'experience_years'),
        if(list_contains(education_levels, education_level), NULL, 'education_level'),
        if(list_contains(locations, location), NULL, 'location'),
        if(list_has_all(all_skills, skills) AND list_count(skills) = len(skills), NULL, 'skills')
    ], lambda name: name IS NOT NULL) AS problems, len(problems) = 0 AS is_valid
    FROM ({build_fill_defaults_sql(table)}), {DEPLOYED_MODEL}
    """


def predicted(forms_sql: str, keys: str) -> str:
    """Build SQL for each form's raw and floored prediction. ``keys`` must be unique per form."""
    return f"""
    SELECT {keys}, any_value(skills) AS scored_skills,
        any_value(intercept) + coalesce(sum(leaf), 0) AS raw_inr,
        greatest(raw_inr, 300000) AS prediction_inr
    FROM ({build_leaf_values_sql(forms_sql, "list_contains(skills, {skill})")}) GROUP BY {keys}
    """


def build_advice_ctes(table: str, key: str) -> str:
    """Build the ``valid``, ``scores``, ``gains`` and ``advice`` CTEs for a table of forms."""
    skill_scenarios_sql = """
    SELECT * REPLACE (list_append(skills, skill) AS skills)
    FROM (SELECT *, unnest(all_skills) AS skill FROM valid) WHERE NOT list_contains(skills, skill)
    """
    return f"""
    valid AS (SELECT * FROM ({build_validation_sql(table)}) WHERE is_valid),
    scores AS (
        SELECT *, prediction_inr - mae AS low_inr, prediction_inr + mae AS high_inr
        FROM valid JOIN ({predicted("FROM valid", key)}) USING ({key})
    ),
    gains AS (
        SELECT {key}, job_title, skill, list_position(all_skills, skill) AS skill_no,
            learned.prediction_inr AS new_prediction_inr,
            learned.prediction_inr - scores.prediction_inr AS gain_inr,
            gain_inr > 1000 AS worthwhile,
            row_number() OVER (PARTITION BY {key} ORDER BY gain_inr DESC, skill_no)::INT AS rank_no
        FROM scores JOIN ({predicted(skill_scenarios_sql, key + ", skill")}) AS learned USING ({key})
    ),
    advice AS (
        SELECT scores.*, coalesce(best, []) AS top_skills, coalesce(gained, []) AS top_gains_inr
        FROM scores LEFT JOIN (
            SELECT {key}, list(skill ORDER BY rank_no) AS best,
                list(gain_inr ORDER BY rank_no) AS gained
            FROM gains WHERE worthwhile AND rank_no <= 3 GROUP BY {key}
        ) USING ({key})
    )
    """


PROFILE_CTES = build_advice_ctes("profiles", "profile_id")

_EXPERIENCE_SCENARIOS = """
SELECT * REPLACE (whole_years AS experience_years) FROM valid, range(21) AS years(whole_years)
"""

_CURVES = f"""
SELECT profile_id, whole_years::INT AS whole_years, prediction_inr / 100000 AS prediction_lpa
FROM ({predicted(_EXPERIENCE_SCENARIOS, "profile_id, whole_years")})
"""

_CAREER_MOVE_SCENARIOS = " UNION ALL ".join(
    f"""SELECT * REPLACE (class_name AS {column}), '{column}' AS column_name
    FROM (SELECT *, unnest({column}s) AS class_name FROM valid) WHERE class_name != {column}"""
    for column in ("job_title", "location", "education_level")
)

_NEXT_SKILL_SCENARIOS = """
SELECT * REPLACE (list_append(held, skill) AS skills), list_position(all_skills, skill) AS skill_no
FROM (
    SELECT valid.*, held, step_no, path.prediction_inr AS so_far, unnest(all_skills) AS skill
    FROM path JOIN valid USING (profile_id)
) WHERE NOT list_contains(held, skill)
"""

FILL_PROFILE_DEFAULTS = build_fill_defaults_sql("profiles")

VALIDATE_PROFILES = (
    f"SELECT profile_id, is_valid, problems FROM ({build_validation_sql('profiles')})"
)

SCORE_PROFILES = f"""
WITH {PROFILE_CTES}
SELECT profile_id, prediction_inr, prediction_inr / 100000 AS prediction_lpa, low_inr, high_inr,
    raw_inr < 300000 AS floored
FROM scores
"""

EXPERIENCE_CURVES = f"WITH {PROFILE_CTES} {_CURVES}"

SKILL_GAINS = f"""
WITH {PROFILE_CTES}
SELECT profile_id, skill, skill_no, new_prediction_inr, gain_inr, worthwhile FROM gains
"""

TOP_SKILL_ADVICE = f"""
WITH {PROFILE_CTES}
SELECT profile_id, rank_no, skill, gain_inr, gain_inr / 100000 AS gain_lpa
FROM gains WHERE worthwhile AND rank_no <= 3
"""

SKILL_ADVICE_BY_TITLE = f"""
WITH {PROFILE_CTES}
SELECT job_title, skill, count(*) AS lacking_profiles, avg(gain_inr) AS mean_gain_inr,
    count(*) FILTER (worthwhile) AS worthwhile_profiles,
    count(*) FILTER (worthwhile AND rank_no <= 3) AS advised_profiles,
    count(*) FILTER (worthwhile AND rank_no = 1) AS first_choice_profiles
FROM gains GROUP BY job_title, skill
"""

SKILL_LEARNING_PATH = f"""
WITH RECURSIVE {PROFILE_CTES},
path(profile_id, step_no, skill, gain_inr, prediction_inr, held) AS (
    SELECT profile_id, 0, NULL::VARCHAR, NULL::DOUBLE, prediction_inr, skills FROM scores
    UNION ALL
    SELECT profile_id, step_no + 1, skill, prediction_inr - so_far, prediction_inr, scored_skills
    FROM ({predicted(_NEXT_SKILL_SCENARIOS, "profile_id, step_no, so_far, skill, skill_no")})
    WHERE prediction_inr - so_far > 1000
    QUALIFY 1 = row_number() OVER (PARTITION BY profile_id ORDER BY prediction_inr DESC, skill_no)
)
SELECT * EXCLUDE (held) FROM path WHERE step_no > 0
"""

CAREER_MOVE_WHAT_IF = f"""
WITH {PROFILE_CTES}
SELECT profile_id, column_name, class_name, moved.prediction_inr,
    moved.prediction_inr - scores.prediction_inr AS change_inr
FROM scores
JOIN ({predicted(_CAREER_MOVE_SCENARIOS, "profile_id, column_name, class_name")}) AS moved USING (profile_id)
"""

ADVICE_REPORT_TEXT = f"""
WITH {PROFILE_CTES}
SELECT profile_id,
    printf('₹ %,d', trunc(prediction_inr)::BIGINT) AS inr_text,
    printf('₹ %.2f LPA', prediction_inr / 100000) AS lpa_text,
    printf(
        '₹ %,d - ₹ %,d (₹ %.2f LPA - ₹ %.2f LPA)',
        round_even(low_inr, 0)::BIGINT, round_even(high_inr, 0)::BIGINT,
        prediction_inr / 100000 - mae / 100000, prediction_inr / 100000 + mae / 100000
    ) AS range_text,
    list_transform(top_gains_inr, lambda gain, place: printf(
        '%s: ₹ %,d (+%.2f LPA)', top_skills[place], trunc(gain)::BIGINT, gain / 100000
    )) AS advice_texts
FROM advice
"""

ADVISE_PROFILES = f"""
WITH {PROFILE_CTES}
SELECT profile_id, model_id, prediction_inr, low_inr, high_inr, curve_lpa, top_skills,
    top_gains_inr, list_has_all(skills, all_skills) AS has_all_skills
FROM advice JOIN (
    SELECT profile_id, list(prediction_lpa ORDER BY whole_years) AS curve_lpa
    FROM ({_CURVES}) GROUP BY profile_id
) USING (profile_id)
"""
