"""DuckDB SQL for the inputs shared across queries."""

from paylens.domain import SKILL_FLAGS

REPORT_COLUMNS = (
    "job_title, experience_years, education_level, location, skills, salary_inr"
)


def build_trim_sql(expr: str) -> str:
    """Build a SQL expression that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def fill_values(table: str) -> str:
    """Build SQL for the median experience and the education and location modes of labelled rows."""
    mode_ctes = ", ".join(
        f"""{cte_name} AS (
            SELECT {column} AS spelling, count(*) AS n FROM labelled WHERE {column} IS NOT NULL
            GROUP BY 1 ORDER BY n DESC, spelling LIMIT 1
        )"""
        for cte_name, column in [("degree", "education_level"), ("city", "location")]
    )
    return f"""
    WITH labelled AS (SELECT * FROM {table} WHERE isfinite(salary_inr)), {mode_ctes}
    SELECT
        count(*) AS labelled_rows,
        median(experience_years) FILTER (isfinite(experience_years)) AS median_experience,
        (SELECT spelling FROM degree) AS education_mode,
        coalesce((SELECT n FROM degree), 0) AS education_mode_rows,
        (SELECT spelling FROM city) AS location_mode,
        coalesce((SELECT n FROM city), 0) AS location_mode_rows
    FROM labelled
    """


def filled(table: str, fitted_on: str | None = None) -> str:
    """Build SQL that selects a table's labelled rows and imputes missing values."""
    return f"""
    SELECT report.* REPLACE (
        if(isfinite(experience_years), experience_years, median_experience) AS experience_years,
        coalesce(education_level, education_mode) AS education_level,
        coalesce(location, location_mode) AS location,
        coalesce(skills, 'Python, SQL') AS skills
    ), salary_inr / 100000 AS salary_lpa
    FROM {table} AS report, ({fill_values(fitted_on or table)})
    WHERE isfinite(salary_inr)
    """


def build_cleaning_sql(table: str, fitted_on: str | None = None) -> str:
    """Build SQL that imputes missing values and normalizes categories in labelled rows."""
    defaults = {
        "job_title": "Software Engineer",
        "location": "Bangalore",
        "education_level": "Bachelor''s",
    }
    category_exprs = ", ".join(f"""coalesce((
            SELECT arg_min(class_name, rule_id) FROM category_rules
            WHERE column_name = '{column}' AND contains(lower(filled.{column}), needle)
        ), '{default}') AS {column}""" for column, default in defaults.items())
    return f"SELECT * REPLACE ({category_exprs}) FROM ({filled(table, fitted_on)}) AS filled"


def build_unpivot_sql(source_sql: str) -> str:
    """Build SQL that unpivots the three categorical columns into one row each."""
    return f"""
    SELECT *,
        unnest(['job_title', 'location', 'education_level']) AS column_name,
        unnest([job_title, location, education_level]) AS class_name
    FROM ({source_sql})
    """


def build_leaf_values_sql(source_sql: str, has_skill_template: str) -> str:
    """Build SQL that returns each row's ``leaf`` value for every tree of its ``model_id``."""
    feature_expr = f"""CASE split_part(feature, '=', 1)
        WHEN 'experience_years' THEN if(feature = 'experience_years', experience_years, 0)
        WHEN 'job_title' THEN (feature = 'job_title=' || job_title)::INT
        WHEN 'location' THEN (feature = 'location=' || location)::INT
        WHEN 'education_level' THEN (feature = 'education_level=' || education_level)::INT
        WHEN 'skill' THEN ({has_skill_template.format(skill="feature[7:]")})::INT
        ELSE 0 END"""
    return f"""
    WITH asked AS (
        SELECT list_sort(list(DISTINCT split.feature)) AS features
        FROM (SELECT unnest(splits) AS split FROM model_trees)
    ),
    trees AS (
        SELECT model_id, round_no, leaves, list_transform(splits, lambda split, place: struct_pack(
            slot := list_position(features, split.feature),
            threshold := split.threshold,
            worth := 1 << (place - 1)
        )) AS tests
        FROM model_trees, asked
    ),
    scored AS (
        SELECT given.*, list_transform(features, lambda feature: {feature_expr}) AS slots
        FROM ({source_sql}) AS given, asked
    )
    SELECT scored.*, round_no, leaves[1 + coalesce(list_sum(list_transform(
        tests, lambda test: (slots[test.slot] > test.threshold)::INT * test.worth
    )), 0)::INT] AS leaf
    FROM scored LEFT JOIN trees USING (model_id)
    """


IMPUTED_REPORTS = filled("salary_raw")
CLEAN_REPORTS = build_cleaning_sql("salary_raw")

SKILL_LIST = str(list(SKILL_FLAGS))

TOKENS = f"list_transform(string_split(skills, ','), lambda piece: {build_trim_sql('piece')})"

DEPLOYED_MODEL = "(SELECT * FROM model_metadata ORDER BY model_id DESC LIMIT 1)"
