"""DuckDB reference SQL for the salary chart queries."""

from paylens.plans.ingestion_sql import INGEST_SALARY_CSV
from paylens.plans.inputs_sql import (
    CLEAN_REPORTS,
    IMPUTED_REPORTS,
    TOKENS,
    build_unpivot_sql,
    build_cleaning_sql,
)

_HISTOGRAM = """
WITH extent AS (
    SELECT if(min(salary_inr) = max(salary_inr), 50000, 0) AS margin,
        min(salary_inr) - margin AS low, max(salary_inr) + margin AS high
    FROM clean HAVING count(*) > 0
),
placed AS (
    SELECT least(floor((salary_inr - low) * 30 / (high - low)), 29) AS bin FROM clean, extent
)
SELECT bin_no::INT AS bin_no,
    (low + (high - low) * bin_no / 30) / 100000 AS low_lpa,
    (low + (high - low) * (bin_no + 1) / 30) / 100000 AS high_lpa,
    (SELECT count(*) FROM placed WHERE bin = bin_no) AS row_count
FROM extent, range(30) AS bins(bin_no)
"""

_TREND = """
SELECT regr_slope(salary_lpa, experience_years) AS slope,
    regr_intercept(salary_lpa, experience_years) AS intercept,
    min(experience_years) AS low, max(experience_years) AS high
FROM clean HAVING low < high
"""

_ROWS_WITH_FENCES = f"""
SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
    salary_inr BETWEEN low_fence AND high_fence AS inside
FROM ({build_unpivot_sql("FROM clean")})
JOIN (
    SELECT column_name, class_name, quantile_cont(salary_inr, 0.25) AS q1,
        quantile_cont(salary_inr, 0.5) AS q2, quantile_cont(salary_inr, 0.75) AS q3
    FROM ({build_unpivot_sql("FROM clean")}) GROUP BY ALL
) USING (column_name, class_name)
"""

_BOXES = f"""
SELECT column_name, class_name, count(*) AS row_count,
    q1 / 100000 AS q1_lpa, q2 / 100000 AS median_lpa, q3 / 100000 AS q3_lpa,
    least(min(salary_inr) FILTER (inside), q1) / 100000 AS whisker_low_lpa,
    greatest(max(salary_inr) FILTER (inside), q3) / 100000 AS whisker_high_lpa,
    count(*) FILTER (NOT inside) AS outlier_count
FROM ({_ROWS_WITH_FENCES}) GROUP BY column_name, class_name, q1, q2, q3
"""

_CITY_MEANS = """
SELECT location, count(*) AS row_count, avg(salary_inr) / 100000 AS mean_lpa,
    (row_number() OVER (ORDER BY avg(salary_inr), location))::INT AS rank_no
FROM clean GROUP BY location
"""

_TOKEN_COUNTS = f"""
SELECT token, count(*) AS mentions FROM (SELECT unnest({TOKENS}) AS token FROM clean) GROUP BY token
"""

SALARY_HISTOGRAM = f"WITH clean AS ({IMPUTED_REPORTS}) SELECT * FROM ({_HISTOGRAM})"

SALARY_DENSITY_CURVE = """
WITH salaries AS (SELECT salary_inr / 100000 AS x FROM salary_raw WHERE isfinite(salary_inr)),
extent AS (
    SELECT count(*) AS n, min(x) AS low, max(x) AS high, stddev_samp(x) * pow(n, -0.2) AS h
    FROM salaries HAVING low < high
),
grid AS (
    SELECT *, low + point_no * (high - low) / 199 AS spot FROM extent, range(200) AS g(point_no)
)
SELECT point_no::INT AS point_no, spot AS salary_lpa,
    avg(exp(-pow((spot - x) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density,
    density * n * (high - low) / 30 AS scaled_count
FROM grid, salaries GROUP BY point_no, spot, n, low, high, h
"""

EXPERIENCE_SALARY_GRID = f"""
SELECT floor(experience_years)::BIGINT AS whole_years, floor(salary_lpa)::BIGINT AS whole_lpa,
    count(*) AS row_count
FROM ({IMPUTED_REPORTS}) GROUP BY ALL
"""

EXPERIENCE_TREND_LINE = f"""
WITH clean AS ({IMPUTED_REPORTS})
SELECT point_no::INT AS point_no, low + point_no * (high - low) / 99 AS experience_years,
    intercept + slope * experience_years AS fitted_lpa, slope, intercept
FROM ({_TREND}), range(100) AS grid(point_no)
"""

SALARY_BOX_STATS = f"WITH clean AS ({CLEAN_REPORTS}) {_BOXES}"

SALARY_OUTLIERS = f"""
WITH clean AS ({CLEAN_REPORTS})
SELECT column_name, row_id, class_name, salary_lpa,
    if(salary_inr < low_fence, 'low', 'high') AS side,
    if(salary_inr < low_fence, low_fence, high_fence) / 100000 AS fence_lpa
FROM ({_ROWS_WITH_FENCES}) WHERE NOT inside
"""

MEAN_SALARY_BY_CITY = f"WITH clean AS ({CLEAN_REPORTS}) {_CITY_MEANS}"

SKILL_TOKEN_COUNTS = f"WITH clean AS ({IMPUTED_REPORTS}) {_TOKEN_COUNTS}"


def _build_chart_sql(
    chart_name: str, label_sql: str, measures: str, source_sql: str
) -> str:
    amounts_sql = ", ".join(f"{measure}::DOUBLE" for measure in measures.split())
    return f"""
    SELECT '{chart_name}' AS chart, {label_sql}::VARCHAR AS label,
        unnest({measures.split()}) AS measure, unnest([{amounts_sql}]) AS amount
    FROM {source_sql}
    """


_BOX_MEASURES = (
    "q1_lpa median_lpa q3_lpa whisker_low_lpa whisker_high_lpa outlier_count"
)
_CHARTS = [
    _build_chart_sql(
        "histogram", "bin_no", "low_lpa high_lpa row_count", f"({_HISTOGRAM})"
    ),
    _build_chart_sql("trend", "'all'", "slope intercept", f"({_TREND})"),
    _build_chart_sql(
        "title_box",
        "class_name",
        _BOX_MEASURES,
        "boxes WHERE column_name = 'job_title'",
    ),
    _build_chart_sql(
        "education_box",
        "class_name",
        _BOX_MEASURES,
        "boxes WHERE column_name = 'education_level'",
    ),
    _build_chart_sql("city_mean", "location", "mean_lpa", f"({_CITY_MEANS})"),
    _build_chart_sql("skill_count", "token", "mentions", f"({_TOKEN_COUNTS})"),
]

EXPLORE_SALARIES = f"""
WITH loaded AS ({INGEST_SALARY_CSV}), clean AS ({build_cleaning_sql("loaded")}), boxes AS ({_BOXES})
{" UNION ALL ".join(_CHARTS)}
"""
