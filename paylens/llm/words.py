"""Vectorized word splitting for text columns."""

import numpy as np
import pyarrow as pa

from paylens.llm.arrays import to_binary_column, flatten_values, lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWER_CASE = bytes(range(256)).lower()


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words, with ASCII letters lowercased, and per-text word offsets.

    A word is a maximal run of non-separator bytes. Null text produces no words.
    """
    data, offsets = flatten_values(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(c not in separators for c in range(256))), bool
    )
    is_continuation = np.zeros(len(raw) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    word_bytes = np.frombuffer(raw.translate(_LOWER_CASE, separators), np.uint8)
    return to_binary_column(
        word_bytes, lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)
