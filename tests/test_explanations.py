from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest

from paylens.domain import FORM_DEFAULTS, PROFILE_FIELDS, SKILL_FLAGS
from paylens.plans import inputs, monitoring
from paylens.sources import model_store

DEFAULT_INPUTS = {name: FORM_DEFAULTS[name] for name in PROFILE_FIELDS} | {
    f"skill={skill}": skill in FORM_DEFAULTS["skills"] for skill in SKILL_FLAGS
}


def predict(ensemble, rows):
    """Return predictions for rows given as dicts mapping input names to values."""

    def get_value(row, feature):
        name, _, category = feature.partition("=")
        return row[feature] if feature in row else row.get(name) == category

    features = {
        f: np.array([get_value(row, f) for row in rows], float)
        for f in ensemble.features
    }
    return ensemble.predict(features, len(rows))


def form_to_inputs(form):
    skill_flags = {f"skill={skill}": skill in form.skills for skill in SKILL_FLAGS}
    return {name: form[name] for name in PROFILE_FIELDS} | skill_flags


def brute_force_shapley_values(ensemble, instance):
    names = [name for name in instance if instance[name] != DEFAULT_INPUTS[name]]
    orders = list(permutations(names))
    coalitions = [order[:count] for order in orders for count in range(len(names) + 1)]
    samples = [
        DEFAULT_INPUTS | {name: instance[name] for name in subset}
        for subset in coalitions
    ]
    deltas = np.diff(predict(ensemble, samples).reshape(len(orders), -1))
    return {
        n: np.mean([row[order.index(n)] for row, order in zip(deltas, orders)])
        for n in names
    }


def test_permutation_importance_matches_rmse_over_all_row_pairs(spark, small_dir):
    trees = model_store.load_deployed(spark, small_dir).trees
    reports = inputs.clean_features(spark, small_dir).toPandas()
    reports = reports.rename(
        columns={flag: f"skill={name}" for name, flag in SKILL_FLAGS.items()}
    )
    rows = reports.to_dict("records")
    salaries = reports.salary_inr.to_numpy()

    def mse(overrides):
        return np.mean(
            (salaries - predict(trees, [row | overrides for row in rows])) ** 2
        )

    actual = (
        monitoring.model_input_importance(spark, small_dir)
        .toPandas()
        .set_index("input_name")
    )
    assert set(actual.index) == set(DEFAULT_INPUTS)
    for name in [*PROFILE_FIELDS, "skill=Python", "skill=Agile"]:
        freqs = reports[name].value_counts(normalize=True).items()
        baseline, permuted = np.sqrt(
            [mse({}), sum(freq * mse({name: v}) for v, freq in freqs)]
        )
        assert tuple(actual.loc[name]) == pytest.approx(
            (baseline, permuted, permuted / baseline)
        )
