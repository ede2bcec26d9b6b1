"""DuckDB SQL for the salary CSV ingestion queries."""

from paylens.plans.inputs_sql import REPORT_COLUMNS
from paylens.sources.csv_files import MISSING_TOKENS, SALARY_CSV

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'


def _parse_number_sql(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


_UNQUOTED_LINES = f"""
SELECT *, regexp_full_match(line_text, '(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*') AS well_quoted,
    list_transform(
        regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1),
        lambda raw: if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)
    ) AS texts
FROM salary_csv_lines WHERE line_text != ''
"""

_FIELDS = (
    f"list_transform(texts, lambda field: if(field IN {MISSING_TOKENS}, NULL, field))"
)

_SPLIT_LINES = f"""
SELECT file_id, line_text, well_quoted, {_FIELDS} AS fields
FROM ({_UNQUOTED_LINES}) WHERE NOT (well_quoted AND texts = {list(SALARY_CSV.header)})
"""

_NARROWEST_TYPE = f"""CASE
    WHEN count(*) = count(try_cast(trim(field) AS BIGINT))
        FILTER (regexp_full_match(field, ' *[+-]?[0-9]+ *')) THEN 'bigint'
    WHEN count(field) = count({_parse_number_sql("field")}) THEN 'double'
    ELSE 'string'
END"""

PARSED_LINES = f"""
SELECT file_id, line_text,
    fields[1] AS job_title, {_parse_number_sql("fields[2]")} AS experience_years,
    fields[3] AS education_level, fields[4] AS location,
    fields[5] AS skills, {_parse_number_sql("fields[6]")} AS salary_inr,
    CASE
        WHEN NOT well_quoted THEN 'quoting'
        WHEN len(fields) > 6 THEN 'too_many_fields'
        WHEN fields[2] IS NOT NULL AND experience_years IS NULL THEN 'bad_experience'
        WHEN fields[6] IS NOT NULL AND salary_inr IS NULL THEN 'bad_salary'
    END AS reason
FROM ({_SPLIT_LINES})
"""

INGEST_SALARY_CSV = (
    f"SELECT file_id, {REPORT_COLUMNS} FROM ({PARSED_LINES}) WHERE reason IS NULL"
)

REJECTED_CSV_LINES = f"""
SELECT file_id, line_text, reason FROM ({PARSED_LINES}) WHERE reason IS NOT NULL
"""

INFER_CSV_SCHEMA = f"""
WITH cells AS (
    SELECT file_id, unnest({SALARY_CSV.columns}) AS column_name, unnest(fields) AS field
    FROM ({_SPLIT_LINES}) WHERE well_quoted AND len(fields) <= 6
)
SELECT file_id, column_name, {_NARROWEST_TYPE} AS inferred_type,
    count(field) AS non_null_count,
    count(*) - count(field) AS null_count
FROM cells GROUP BY file_id, column_name
"""

READ_CSV_BY_HEADER = f"""
WITH lines AS ({_UNQUOTED_LINES}),
headers AS (
    SELECT file_id, texts AS header FROM lines
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_id) = 1
        AND well_quoted AND list_unique(texts) = len(texts) AND NOT list_contains(texts, '')
),
records AS (
    SELECT file_id, header, {_FIELDS} AS fields,
        row_number() OVER (PARTITION BY file_id ORDER BY line_id) - 1 AS record_no
    FROM lines JOIN headers USING (file_id)
    WHERE well_quoted AND texts != header AND len(texts) <= len(header)
),
cells AS (
    SELECT file_id, record_no, unnest(header) AS column_name, unnest(fields) AS field FROM records
),
kinds AS (SELECT file_id, column_name, {_NARROWEST_TYPE} AS inferred_type FROM cells GROUP BY 1, 2)
SELECT file_id, record_no, column_name, inferred_type,
    if(inferred_type = 'bigint', try_cast(trim(field) AS BIGINT), NULL) AS long_value,
    if(inferred_type = 'double', {_parse_number_sql("field")}, NULL) AS double_value,
    if(inferred_type = 'string', field, NULL) AS text_value
FROM cells JOIN kinds USING (file_id, column_name)
"""
