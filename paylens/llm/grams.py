"""Symbol stream encoding of texts, and keys for the n-grams ending at each position.

A text is encoded as ``START``, its words and ``END``. A vocabulary word's symbol is derived from
its index; any other word gets a negative hash. The n-gram of depth d at a position consists of that
symbol and the d preceding ones. It is identified by a 64-bit key and never crosses a text boundary.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from paylens.llm.arrays import (
    to_binary_column,
    to_bytes_list,
    flatten_values,
    mix64,
    concat_ranges,
)

START, END, FIRST_WORD = range(3)
NO_GRAM, EMPTY_GRAM = range(2)
PACKED_SCHEMA = "codes binary, escaped binary"
CODE_TYPE = np.dtype("<u2")

_ESCAPE = np.iinfo(CODE_TYPE).max
_SIGN_BIT = np.iinfo(np.int64).min


def hash_words_to_symbols(words: pa.Array) -> np.ndarray:
    """Hash out-of-vocabulary words to negative symbols."""
    hashes = map(xxhash.xxh3_64_intdigest, to_bytes_list(words))
    return np.fromiter(hashes, np.uint64).view(np.int64) | _SIGN_BIT


def build_symbol_stream(words: pa.Array, offsets: np.ndarray, vocabulary: pa.Array):
    """Encode tokenised texts and return the symbol stream with its per-text offsets."""
    word_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
    oov_positions = np.flatnonzero(word_ids < 0)
    symbols = word_ids.astype(np.int64) + FIRST_WORD
    symbols[oov_positions] = hash_words_to_symbols(words.take(oov_positions))

    stream_offsets = offsets + 2 * np.arange(len(offsets))
    stream = np.full(stream_offsets[-1], END)
    stream[stream_offsets[:-1]] = START
    stream[concat_ranges(stream_offsets[:-1] + 1, np.diff(offsets))] = symbols
    return stream, stream_offsets


def pack_symbols(symbols: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Pack symbol rows into ``PACKED_SCHEMA`` columns. Small symbols take 2 bytes, others 10."""
    codes = np.minimum(symbols.view(np.uint64), _ESCAPE).astype(CODE_TYPE)
    escaped = np.flatnonzero(codes == _ESCAPE)
    escaped_offsets = np.searchsorted(escaped, offsets)
    return to_binary_column(codes, offsets), to_binary_column(
        symbols[escaped], escaped_offsets
    )


def unpack(packed: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``PACKED_SCHEMA`` columns into symbols and offsets."""
    codes, offsets = flatten_values(packed["codes"], CODE_TYPE)
    symbols = codes.astype(np.int64)
    symbols[np.flatnonzero(codes == _ESCAPE)] = flatten_values(
        packed["escaped"], np.int64
    )[0]
    return symbols, offsets


def sliding_windows(stream: np.ndarray, width: int) -> np.ndarray:
    """Return the ``width`` symbols ending at each position in a stream of complete texts."""
    padded = np.pad(stream, (width - 1, 0), constant_values=START)
    return np.lib.stride_tricks.sliding_window_view(padded, width)


def take_windows(windows: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return ``windows[positions]``. Copying each window as one value is several times faster."""
    width = windows.shape[1]
    void_view = windows.view(f"V{width * windows.itemsize}")[:, 0]
    return void_view[positions].view(windows.dtype).reshape(-1, width)


def extended(keys: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Return the n-gram keys obtained by prepending one symbol from ``earlier`` to each n-gram."""
    return mix64((keys + earlier).view(np.uint64)).view(np.int64)


def gram_keys(windows: np.ndarray) -> np.ndarray:
    """Return the windows' keys, one row per depth, with ``NO_GRAM`` where a text is too short."""
    keys = np.empty(windows.shape[::-1], np.int64)
    key = EMPTY_GRAM
    in_text = np.ones(len(windows), bool)
    for depth_keys, symbols in zip(keys, windows.T[::-1]):
        key = extended(key, symbols)
        np.multiply(key, in_text, out=depth_keys)
        in_text &= symbols != START
    return keys


@dataclass(frozen=True)
class GramRouter:
    """Assigns routing keys that co-locate an n-gram's occurrences while avoiding hot-key skew.

    An n-gram's route is the key of its shortest suffix that is not ``hot``. If all suffixes are
    hot, it is unrouted (``NO_GRAM``) and may appear in any shard. All routed n-grams ending at the
    same position therefore share a route.
    """

    width: int
    shard_places: int
    hot: pd.Index

    def is_hot(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams that are too frequent to use as routing keys."""
        return self.hot.get_indexer(keys) >= 0

    def routes(self, windows: np.ndarray) -> np.ndarray:
        """Return the routing key of each window's longest n-gram."""
        routes = extended(EMPTY_GRAM, windows[:, -1])
        pending = np.flatnonzero(self.is_hot(routes))
        for current, preceding in pairwise(windows.T[::-1]):
            extended_keys = extended(routes[pending], preceding[pending])
            routes[pending] = np.where(
                current[pending] == START, NO_GRAM, extended_keys
            )
            pending = pending[self.is_hot(routes[pending])]
        routes[pending] = NO_GRAM
        return routes
