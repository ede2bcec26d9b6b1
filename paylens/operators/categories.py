"""Map free text to standard classes using ordered substring rules, and audit rule coverage."""

import re
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.domain import CATEGORY_KEYWORDS, DEFAULT_CATEGORIES
from paylens.execution import collect_bounded, create_local_table
from paylens.functions.sql import quote_identifier, number_literal, text_literal
from paylens.functions.text import normalize_text
from paylens.operators.profiling import unpivot_classes
from paylens.sources.catalog import SCHEMAS

MAX_RULES = 2_000


@dataclass(frozen=True, order=True)
class Rule:
    """Map ``column_name`` values containing the lowercase ``needle`` to ``class_name``."""

    rule_id: int
    column_name: str
    needle: str
    class_name: str


@dataclass(frozen=True)
class RuleSet:
    """Classification rules and per-column defaults. The lowest matching ``rule_id`` applies.

    Rules are configuration. They are compiled into a ``CASE`` expression, so classifying needs
    neither a join nor a shuffle.
    """

    rules: tuple[Rule, ...]
    defaults: Mapping[str, str]

    def __post_init__(self) -> None:
        if len(self.rules) > MAX_RULES:
            raise ValueError(f"There are more than {MAX_RULES:,} class rules.")

    @classmethod
    def standard(cls) -> Self:
        """Return the built-in rules for job titles, cities and degrees."""
        entries = [
            (column, keyword, class_name)
            for column, classes in CATEGORY_KEYWORDS.items()
            for class_name, keywords in classes.items()
            for keyword in keywords
        ]
        return cls(
            tuple(Rule(i, *rule) for i, rule in enumerate(entries, 1)),
            DEFAULT_CATEGORIES,
        )

    @classmethod
    def from_table(
        cls, rules: DataFrame, defaults: Mapping[str, str] = DEFAULT_CATEGORIES
    ) -> Self:
        """Load rules from a DataFrame whose columns match the fields of :class:`Rule`."""
        rows = collect_bounded(rules, MAX_RULES, "class rules")
        return cls(tuple(sorted(Rule(**row.asDict()) for row in rows)), defaults)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the rules as a DataFrame that :meth:`from_table` can load."""
        return create_local_table(
            spark, map(asdict, self.rules), SCHEMAS["category_rules"]
        )

    def of_column(self, column: str) -> list[Rule]:
        """Return a column's rules in order of precedence."""
        return sorted(rule for rule in self.rules if rule.column_name == column)

    def classes(self, column: str) -> list[str]:
        """Return all possible classes for a column, starting with the default."""
        class_names = [rule.class_name for rule in self.of_column(column)]
        return list(dict.fromkeys([self.defaults[column], *class_names]))


def _build_case_sql(branches: Mapping[str, str], otherwise: str) -> str:
    cases = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches.items()
    )
    return f"CASE {cases} ELSE {otherwise} END" if branches else otherwise


def _build_first_match_sql(
    text: str, results: list[tuple[Rule, str]], otherwise: str
) -> str:
    branches: dict[str, str] = {}
    for rule, result in results:
        branches.setdefault(
            f"contains({quote_identifier(text)}, {text_literal(rule.needle)})", result
        )
    return _build_case_sql(branches, otherwise)


def _build_class_sql(text: str, rules: RuleSet, column: str) -> str:
    results = [
        (rule, text_literal(rule.class_name)) for rule in rules.of_column(column)
    ]
    return _build_first_match_sql(text, results, text_literal(rules.defaults[column]))


def _build_rule_id_sql(text: str, rules: RuleSet, column: str) -> str:
    results = [(rule, number_literal(rule.rule_id)) for rule in rules.of_column(column)]
    return _build_first_match_sql(text, results, "bigint(NULL)")


def classify(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Replace free text with its class in each column of ``df`` covered by the rule set."""
    columns = [column for column in rules.defaults if column in df.columns]
    lowercase_df = df.withColumns({column: F.lower(column) for column in columns})
    return lowercase_df.withColumns(
        {c: F.expr(_build_class_sql(c, rules, c)) for c in columns}
    )


def _classify_distinct_values(
    df: DataFrame, rules: RuleSet, normalize: Callable[[str], Column] = F.lower
) -> DataFrame:
    """Return one row per column and distinct value, with its ``row_count`` and applied rule."""

    def build_column_case_sql(build_sql: Callable[[str, RuleSet, str], str]) -> str:
        branches = {
            f"column_name = {text_literal(column)}": build_sql(
                "spelling", rules, column
            )
            for column in rules.defaults
        }
        return _build_case_sql(branches, "NULL")

    return (
        unpivot_classes(df, list(rules.defaults))
        .groupBy("column_name", F.col("class_name").alias("text"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("spelling", normalize("text"))
        .selectExpr(
            "*",
            f"{build_column_case_sql(_build_class_sql)} AS class_name",
            f"{build_column_case_sql(_build_rule_id_sql)} AS rule_id",
        )
    )


def spelling_map(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the class, applied rule, row count and raw variant count per normalised value."""
    return (
        _classify_distinct_values(df, rules, normalize_text)
        .groupBy("column_name", "spelling", "class_name", "rule_id")
        .agg(
            F.sum("row_count").alias("row_count"), F.count("text").alias("raw_variants")
        )
    )


def class_counts(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Rank each column's classes by row count, and count the rows that matched no rule."""
    rank_window = Window.partitionBy("column_name").orderBy(
        F.desc("row_count"), "class_name"
    )
    return (
        _classify_distinct_values(df, rules)
        .groupBy("column_name", "class_name")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(if(rule_id IS NULL, row_count, 0)) AS default_rows"),
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
    )


def rule_coverage(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Count, per rule, the rows matched, classified, and overridden by a rule for another class.

    ``inside_word_rows`` counts classified rows where the keyword never appears as a whole word,
    such as ``pm`` in ``development``. These are likely false positives.
    """
    rules_df = create_local_table(
        df.sparkSession,
        [
            asdict(rule) | {"as_word": f"(?<![a-z]){re.escape(rule.needle)}(?![a-z])"}
            for rule in rules.rules
        ],
        SCHEMAS["category_rules"] + ", as_word string",
    )
    matches_df = (
        _classify_distinct_values(df, rules)
        .withColumnsRenamed({"rule_id": "winning_rule", "class_name": "winning_class"})
        .join(F.broadcast(rules_df), "column_name")
        .filter("contains(spelling, needle)")
    )
    conditions = {
        "matched_rows": "winning_rule IS NOT NULL",
        "won_rows": "winning_rule = rule_id",
        "overruled_rows": "winning_class != class_name",
        "inside_word_rows": "winning_rule = rule_id AND spelling NOT RLIKE as_word",
    }
    return (
        matches_df.unionByName(rules_df, allowMissingColumns=True)
        .groupBy("rule_id", "column_name", "needle")
        .agg(
            *[
                F.expr(f"sum(if({cond}, row_count, 0)) AS {name}")
                for name, cond in conditions.items()
            ]
        )
    )
