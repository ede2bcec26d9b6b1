"""Error-correcting output codes (ECOC) for multiclass classification with binary classifiers."""

import numpy as np

_MAX_EXHAUSTIVE_CLASSES = 6
_SMOOTHING = 0.01


def build_codewords(n_classes: int) -> np.ndarray:
    """Build the +1/-1 codebook, with one row per class and one column per binary classifier.

    Uses an exhaustive code for up to six classes, and rows of a Hadamard matrix otherwise. In both
    cases, any two codewords differ in more than half of their bits.
    """
    classes = np.arange(n_classes)[:, None]
    if n_classes <= _MAX_EXHAUSTIVE_CLASSES:
        bits = np.arange(1, 1 << max(n_classes - 1, 0)) >> classes & 1
    else:
        bits = (
            np.bitwise_count(classes & np.arange(1, 1 << (n_classes - 1).bit_length()))
            & 1
        )
    return 1 - 2 * bits.astype(np.int64)


def bit_weights(feature_counts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Fit one naive Bayes classifier per bit and return each feature's log odds of +1 versus -1.

    ``feature_counts`` has one row per class. Classes on the same side of a split are weighted
    equally regardless of how much text they have. Features unseen in all classes get zero weight.
    """
    frequencies = feature_counts / np.maximum(
        feature_counts.sum(axis=1, keepdims=True), 1
    )
    frequencies += _SMOOTHING * (frequencies.mean(axis=0) + 1 / feature_counts.shape[1])
    pos_weights, neg_weights = (
        (codebook == sign) / (codebook == sign).sum(axis=0) for sign in (1, -1)
    )
    return np.log((pos_weights.T @ frequencies) / (neg_weights.T @ frequencies)).astype(
        np.float32
    )


def loss_weights(correct_counts: np.ndarray, class_totals: np.ndarray) -> np.ndarray:
    """Weight each bit by its smoothed accuracy on each class, normalized to sum to 1 per class."""
    accuracies = (correct_counts + 1) / (class_totals[:, None] + 2)
    return accuracies / accuracies.sum(axis=1, keepdims=True)


def decode(
    margins: np.ndarray, codebook: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Convert margins to class probabilities by softmax over negated weighted logistic losses."""
    losses = np.logaddexp(0, -margins) @ (weights * (codebook > 0)).T
    losses += np.logaddexp(0, margins) @ (weights * (codebook < 0)).T
    odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
    return odds / odds.sum(axis=1, keepdims=True)
