"""Verify that approximate queries stay within their stated error bounds."""

import numpy as np
import pytest

from paylens.plans import exploration, exploration_sql
from paylens.plans.inputs_sql import CLEAN_REPORTS
from tests.support import assert_same_rows, brute_force_density, run_sql


@pytest.fixture(params=["medium", "awkward", "bare", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def clean(data_dir):
    return run_sql(CLEAN_REPORTS, data_dir).to_pandas()


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir, clean):
    class_stats = exploration.approx_salary_quartiles(spark, data_dir).collect()
    assert sum(row.row_count for row in class_stats) == 3 * len(clean)
    for column_name, class_name, count, *quartiles in class_stats:
        salaries = clean.salary_lpa[clean[column_name] == class_name]
        for probability, estimate in zip([0.25, 0.5, 0.75], quartiles):
            assert (salaries < estimate).sum() <= (probability + 0.001) * count + 1
            assert (salaries <= estimate).sum() >= (probability - 0.001) * count - 1


def test_approx_density_error_is_within_one_percent_of_peak(spark, data_dir, clean):
    curves = (
        exploration.approx_density_by_title(spark, data_dir)
        .orderBy("point_no")
        .toPandas()
    )
    salaries = {
        title: pay
        for title, pay in clean.groupby("job_title").salary_lpa
        if pay.std() > 0
    }
    assert set(curves.job_title) == set(salaries)
    for title, curve in curves.groupby("job_title"):
        exact = brute_force_density(salaries[title].to_numpy())
        assert np.abs(curve.density - exact).max() <= 0.01 * exact.max()


def test_approx_top_skills_includes_frequent_and_excludes_rare_skills(spark, data_dir):
    exact = dict(
        run_sql(exploration_sql.SKILL_TOKEN_COUNTS, data_dir).to_pandas().to_numpy()
    )
    total = sum(exact.values())
    actual = exploration.approx_top_skills(spark, data_dir).collect()
    assert {token for token, n in exact.items() if n >= total / 1_000} <= {
        r.token for r in actual
    }
    for token, mentions, total_mentions in actual:
        assert abs(mentions - exact[token]) <= total / 2_000 <= exact[token]
        assert total_mentions == total


def test_trend_band_contains_trend_line(spark, data_dir):
    band = exploration.experience_trend_band(spark, data_dir).toArrow()
    line = run_sql(exploration_sql.EXPERIENCE_TREND_LINE, data_dir)
    assert_same_rows(band.select(range(3)), line.select(range(3)))
    assert all(
        row["low_lpa"] < row["fitted_lpa"] < row["high_lpa"] for row in band.to_pylist()
    )
