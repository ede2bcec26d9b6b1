"""DuckDB reference SQL for the queries that profile, clean and update the reports."""

from paylens.plans.inputs_sql import (
    CLEAN_REPORTS,
    IMPUTED_REPORTS,
    REPORT_COLUMNS,
    build_unpivot_sql,
    build_cleaning_sql,
    fill_values,
    build_trim_sql,
)

_COLUMN_TYPES = {
    "job_title": "string",
    "experience_years": "double",
    "education_level": "string",
    "location": "string",
    "skills": "string",
    "salary_inr": "double",
}


def _build_summary_sql(reports_sql: str) -> str:
    column_stats_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
            count(*) AS row_count, 6 AS column_count,
            count({name}) FILTER ({f"isfinite({name})" if data_type == "double" else "true"})
                AS present_count
        FROM reports"""
        for position, (name, data_type) in enumerate(_COLUMN_TYPES.items(), start=1)
    )
    return f"""
    WITH reports AS ({reports_sql})
    SELECT *, row_count - present_count AS missing_count FROM ({column_stats_sql})
    """


PREVIEW_SALARY_ROWS = "SELECT * FROM salary_raw ORDER BY row_id LIMIT 5"

COLUMN_SUMMARY = _build_summary_sql("SELECT * FROM salary_raw")

MISSING_VALUES_BY_STAGE = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, column_name, row_count, missing_count FROM ({_build_summary_sql(reports_sql)})"
    for stage, reports_sql in [
        ("raw", "SELECT * FROM salary_raw"),
        ("labelled", "SELECT * FROM salary_raw WHERE isfinite(salary_inr)"),
        ("filled", IMPUTED_REPORTS),
    ]
)

IMPUTATION_VALUES = fill_values("salary_raw")

CLEAN_SALARY_TABLE = CLEAN_REPORTS

_RAW_TEXT_COUNTS = f"""
SELECT column_name, class_name AS raw_text, count(*) AS n
FROM ({build_unpivot_sql(IMPUTED_REPORTS)}) GROUP BY ALL
"""


def _build_classification_sql(spelling_sql: str) -> str:
    return f"""
    SELECT texts.*, min(rule_id) AS rule_id,
        coalesce(arg_min(class_name, rule_id), CASE texts.column_name
            WHEN 'job_title' THEN 'Software Engineer'
            WHEN 'location' THEN 'Bangalore'
            ELSE 'Bachelor''s' END) AS class_name
    FROM (SELECT *, {spelling_sql} AS spelling FROM ({_RAW_TEXT_COUNTS})) AS texts
    LEFT JOIN category_rules AS rules
        ON rules.column_name = texts.column_name AND contains(spelling, needle)
    GROUP BY texts.column_name, raw_text, n, spelling
    """


_NORMALISED = f"coalesce(lower({build_trim_sql('raw_text')}), 'nan')"

SPELLING_CLASS_MAP = f"""
SELECT column_name, spelling, class_name, rule_id,
    sum(n)::BIGINT AS row_count, count(raw_text) AS raw_variants
FROM ({_build_classification_sql(_NORMALISED)}) GROUP BY ALL
"""

RULE_COVERAGE = f"""
WITH matches AS (
    SELECT rules.*, coalesce(n, 0) AS n,
        decided.rule_id = rules.rule_id AS won,
        decided.class_name != rules.class_name AS overruled,
        list_filter(range(1, length(spelling) + 1), lambda start:
            substr(spelling, start, length(needle)) = needle
            AND substr(' ' || spelling, start, 1) NOT BETWEEN 'a' AND 'z'
            AND substr(spelling, start + length(needle), 1) NOT BETWEEN 'a' AND 'z'
        ) AS whole_words
    FROM category_rules AS rules
    LEFT JOIN ({_build_classification_sql("lower(raw_text)")}) AS decided
        ON rules.column_name = decided.column_name AND contains(spelling, needle)
)
SELECT rule_id, column_name, needle,
    sum(n)::BIGINT AS matched_rows,
    sum(if(won, n, 0))::BIGINT AS won_rows,
    sum(if(overruled, n, 0))::BIGINT AS overruled_rows,
    sum(if(won AND len(whole_words) = 0, n, 0))::BIGINT AS inside_word_rows
FROM matches GROUP BY ALL
"""

CLASS_COUNTS = f"""
SELECT column_name, class_name,
    sum(n)::BIGINT AS row_count,
    sum(if(rule_id IS NULL, n, 0))::BIGINT AS default_rows,
    (row_number() OVER (PARTITION BY column_name ORDER BY sum(n) DESC, class_name))::INT AS rank_no
FROM ({_build_classification_sql("lower(raw_text)")}) GROUP BY column_name, class_name
"""

MERGE_SALARY_SUBMISSIONS = f"""
SELECT row_id, {REPORT_COLUMNS}, submission_id
FROM (SELECT * FROM salary_raw UNION ALL BY NAME SELECT * FROM salary_submissions)
QUALIFY 1 = row_number() OVER (
    PARTITION BY row_id ORDER BY submitted_at DESC NULLS LAST, submission_id DESC
)
"""

REFRESH_CLEAN_TABLE = f"""
WITH merged AS ({MERGE_SALARY_SUBMISSIONS}),
old_rows AS (SELECT row_id, {REPORT_COLUMNS} FROM ({CLEAN_REPORTS})),
new_rows AS (SELECT row_id, {REPORT_COLUMNS} FROM ({build_cleaning_sql("merged")}))
SELECT row_id, if(row_id IN (SELECT row_id FROM old_rows), 'update', 'insert') AS change_type,
    {REPORT_COLUMNS}
FROM (SELECT * FROM new_rows EXCEPT SELECT * FROM old_rows)
UNION ALL
SELECT row_id, 'delete', {REPORT_COLUMNS} FROM old_rows ANTI JOIN new_rows USING (row_id)
"""
