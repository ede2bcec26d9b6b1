"""Verify the physical plan properties that queries need to scale to large tables."""

import re
import subprocess
import sys

import pytest
from paylens.operators.quantiles import sort_with_prefix_sums
from paylens.plans import exploration, features, ingestion, inputs, monitoring, pay
from paylens.sources.catalog import stream_table
from paylens.streaming.base import deduplicate_messages


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query):
        query(spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        monitoring.predict_reported_salaries,
    ],
)
def test_scoring_uses_single_python_udf_without_join_or_shuffle(plan_of, query):
    plan = plan_of(query)
    assert len(re.findall("ArrowEvalPython|MapInArrow|BatchEvalPython", plan)) == 1
    assert not re.search("Join|hashpartitioning|SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [
        features.training_features,
        features.encode_training_rows,
        features.holdout_split,
        features.validation_folds,
    ],
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|EvalPython|InArrow|InPandas", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        exploration.salary_box_stats,
        exploration.salary_outliers,
        exploration.salary_density_curve,
        exploration.approx_density_by_title,
        pay.experience_pay_curve,
        pay.profile_peer_percentile,
    ],
)
def test_distribution_queries_avoid_cross_joins_and_collecting_groups(plan_of, query):
    assert not re.search(
        r"CartesianProduct|NestedLoop|percentile\(|collect_list", plan_of(query)
    )


def test_scan_prunes_columns_and_pushes_down_label_filter(plan_of):
    plan = plan_of(exploration.mean_salary_by_city)
    assert "ReadSchema: struct<location:string,salary_inr:double>" in plan
    assert "PushedFilters: [IsNotNull(salary_inr)" in plan


def test_each_csv_line_is_parsed_once(plan_of):
    assert plan_of(ingestion.rejected_csv_lines).count("regexp_extract_all") == 1


def test_top_skills_applies_partial_window_group_limit(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of(pay.top_skills_by_title)
    )


def test_training_reads_materialized_features_instead_of_raw_reports(plan_of):
    plan = plan_of(lambda *args: inputs.load_training_data(*args).rows)
    assert "salary_raw" not in plan and "skills" not in plan


@pytest.mark.parametrize(
    "query", [exploration.salary_box_stats, exploration.salary_outliers]
)
def test_box_plot_reads_materialized_classes_instead_of_raw_reports(
    spark, small_dir, query
):
    files = query(spark, small_dir).inputFiles()
    assert files and not any("salary_raw" in path for path in files)


def test_prefix_sums_use_single_shuffle(spark, plan_of):
    sums_df = sort_with_prefix_sums(
        spark.range(9).selectExpr("-id AS x", "id AS weight"), ["x"]
    )
    assert plan_of(lambda *_: sums_df).count("Exchange") == 1


def test_messages_are_deduplicated_without_python_udfs(spark, small_dir, plan_of):
    stream_df = stream_table(spark, small_dir, "profile_requests")
    plan = plan_of(lambda *_: deduplicate_messages(stream_df, "request_id"))
    assert "Deduplicate" in plan and not re.search("EvalPython|InArrow|InPandas", plan)
