import tracemalloc

import numpy as np
import pytest

from paylens.models.trees import Ensemble, SplitCondition


@pytest.mark.parametrize("depth", [8, 9, 12, 16])
def test_deep_tree_traversal_avoids_per_node_bitmaps(depth):
    rng, row_count = np.random.default_rng(3), 10_001
    feature_matrix = rng.random((20, row_count))
    features = {f"x{i}": values for i, values in enumerate(feature_matrix)}
    splits = rng.integers(20, size=2**depth - 1)
    leaf_values = rng.random(2**depth)
    ensemble = Ensemble(
        0.0, [SplitCondition(name, 0.5) for name in features], [splits], [leaf_values]
    )
    leaf_idx = np.zeros(row_count, int)
    for level in range(depth):
        leaf_idx += 2**level * (
            feature_matrix[splits[2**level - 1 + leaf_idx], np.arange(row_count)] > 0.5
        )

    tracemalloc.start()
    predictions = ensemble.predict(features, row_count)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert predictions.tolist() == leaf_values[leaf_idx].tolist()
    assert peak_bytes < 200 * row_count
