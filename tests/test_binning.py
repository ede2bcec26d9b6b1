import re

import numpy as np
import pytest

from paylens.execution import scratch_table
from paylens.models import boosting
from paylens.models.binning import build_code_columns
from paylens.operators.encoding import Encoding
from paylens.operators.features import FeatureSpec
from tests.support import column, table

# The JVM never JIT-compiles methods whose bytecode exceeds this size; they stay interpreted.
MAX_COMPILED_BYTES = 8_000


@pytest.mark.parametrize("cut_count", [0, 1, 2, 31, 32, 63])
def test_bin_index_equals_number_of_thresholds_exceeded(spark, cut_count):
    thresholds = np.arange(float(cut_count)).tolist()
    values = np.arange(-1, 65, 0.5).tolist()
    df = table(spark, "x double", [(x,) for x in [None, *values]])
    codes, _, _ = build_code_columns(Encoding(1, {}, {}, {}), {"x": thresholds})
    assert column(df.select(codes), "code_0") == [
        0,
        *np.searchsorted(thresholds, values),
    ]


def test_binning_codegen_stays_below_jit_method_size_limit(spark, capsys):
    flags = {f"f{i}": f"f{i}" for i in range(15)}
    classes = {f"c{i}": list("0123456") for i in range(3)}
    df = spark.range(100).selectExpr(
        "double(id) AS x",
        *[f"string(id % {i + 5}) AS {name}" for i, name in enumerate(classes)],
        *[f"int(getbit(id, {i})) AS {name}" for i, name in enumerate(flags)],
    )
    codes, _, _ = build_code_columns(
        Encoding(1, {}, classes, flags), {"x": np.arange(63.0).tolist()}
    )
    with scratch_table(df) as materialized_df:
        materialized_df.select(codes).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_BYTES


def test_binned_rows_reuse_condensed_table_without_rematerializing(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MIN_BINNED_INPUTS", 1)
    df = spark.range(4).selectExpr("double(id % 2) AS x", "double(id) AS y")
    with boosting.boosting_rows(df, FeatureSpec("y", numbers=("x",)), 1) as (binned, _):
        assert "label_variance" in spark.read.parquet(*binned.rows.inputFiles()).columns
