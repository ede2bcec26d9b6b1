"""Detect benchmark contamination in a corpus by word n-gram matching."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.arrays import (
    to_list_column,
    lengths_to_offsets,
    concat_ranges,
    element_row_indices,
)
from paylens.llm.corpus import join_by_document_key, document_key, unique_column_name
from paylens.llm.staging import materialize
from paylens.llm.tasks import broadcast_model, struct_udf
from paylens.llm.words import NOT_ALPHANUMERIC, split_words
from paylens.llm.wu_manber import WuManber

WINDOW_WORDS = 13
MIN_CONTAMINATION_PERCENT = 5
PASS_BYTES = 4 << 20

_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
_ARRAY_COLUMNS = ("hit_words", "item_ids")


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)


class _WindowIndex:
    """Inverted index from distinct windows of one width to the items that contain them."""

    def __init__(self, windows: np.ndarray, item_idx: np.ndarray):
        patterns, inverse = np.unique(windows, axis=0, return_inverse=True)
        self.matcher = WuManber(patterns)
        pattern_idx, self._items = _distinct_pairs(inverse.ravel(), item_idx)
        self._offsets = lengths_to_offsets(np.bincount(pattern_idx))

    def items_in(
        self, text_idx: np.ndarray, pattern_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (text, pattern) matches into (text, item) pairs."""
        text_idx, pattern_idx = _distinct_pairs(text_idx, pattern_idx)
        starts = self._offsets[pattern_idx]
        counts = self._offsets[pattern_idx + 1] - starts
        return np.repeat(text_idx, counts), self._items[concat_ranges(starts, counts)]


class _BenchmarkIndex:
    """Search index over a batch of items. Out-of-vocabulary words map to one unknown symbol."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self._item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        texts = pa.array([text for _, text in items], pa.binary())
        words, offsets = split_words(texts, NOT_ALPHANUMERIC)
        self._vocabulary = words.unique()
        symbols = self._symbols(words)
        sizes = np.diff(offsets)
        widths = np.minimum(sizes, window)
        self._windows = []
        for width in np.unique(widths[widths > 0]):
            counts = np.where(widths == width, sizes - width + 1, 0)
            positions = concat_ranges(offsets[:-1], counts)[:, None] + np.arange(width)
            self._windows.append(
                _WindowIndex(symbols[positions], element_row_indices(counts))
            )

    def _symbols(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each text's word count, matched word positions and matched item ids."""
        words, offsets = split_words(texts, NOT_ALPHANUMERIC)
        symbols = self._symbols(words)
        hit_mask = np.zeros(len(words), bool)
        matches = [np.empty((2, 0), np.int64)]
        for index in self._windows:
            starts, pattern_idx = index.matcher.find(symbols)
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + index.matcher.width <= offsets[text_idx + 1]
            hit_mask[starts[in_bounds, None] + np.arange(index.matcher.width)] = True
            matches.append(index.items_in(text_idx[in_bounds], pattern_idx[in_bounds]))

        positions = np.flatnonzero(hit_mask)
        hit_offsets = np.searchsorted(positions, offsets)
        hit_words = to_list_column(
            positions - np.repeat(offsets[:-1], np.diff(hit_offsets)), hit_offsets
        )
        text_idx, item_idx = _distinct_pairs(*np.concatenate(matches, axis=1))
        item_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
        return (
            np.diff(offsets),
            hit_words,
            to_list_column(self._item_ids.take(item_idx), item_offsets),
        )


def _batch_benchmark_items(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[tuple[list, bool]]:
    """Yield ``(items, is_last)`` batches of at most ``max_bytes``, or of one oversized item."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    items, size = [], 0
    for item_id, text in items_df.filter("length(text) > 0").toLocalIterator():
        if items and size + len(text) > max_bytes:
            yield items, False
            items, size = [], 0
        items.append((item_id, bytes(text)))
        size += len(text)
    yield items, True


def _search_benchmark_items(spark: SparkSession, items: list, window: int):
    index = broadcast_model(spark, _BenchmarkIndex(items, window))
    return index, struct_udf(lambda texts: index.value.search(texts), _HITS_SCHEMA)(
        "text"
    )


def _merged(hit_dfs: list[DataFrame]) -> DataFrame:
    arrays = [
        F.flatten(F.collect_set(f"hits.{name}")).alias(name) for name in _ARRAY_COLUMNS
    ]
    return reduce(DataFrame.union, hit_dfs).groupBy("key").agg(F.struct(*arrays))


def _summarize_contamination(
    n_words: Column, hit_words: Column, item_ids: Column, min_percent: float
) -> Column:
    n_hit = F.size(hit_words).cast("long")
    return F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.sort_array(hit_words).alias("hit_words"),
        F.sort_array(F.array_distinct(F.array_compact(item_ids))).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * n_words)).alias("contaminated"),
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    output: str = "contamination",
    window: int = WINDOW_WORDS,
    min_percent: float = MIN_CONTAMINATION_PERCENT,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Flag the words in each document that match an n-gram of a benchmark (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An
    n-gram is ``window`` consecutive words of an item, or the whole item if shorter. ``output`` has
    ``n_words``, ``n_hit``, ``hit_words`` (positions), ``item_ids`` (sorted distinct strings) and
    ``contaminated``, which is true if at least one word and ``min_percent`` of all words match.

    Null texts in either input have no words. Items with a null id still match but are omitted from
    ``item_ids``. Each row is evaluated on its own text, so duplicate rows get identical results.

    ``pass_bytes`` limits how much benchmark text is broadcast at once. If the benchmark fits, the
    corpus is not shuffled. Otherwise it is scanned once per batch and joined once with the hits.
    """
    spark, hit_dfs = docs_df.sparkSession, []
    for items, is_last in _batch_benchmark_items(benchmark, pass_bytes):
        index, hits = _search_benchmark_items(spark, items, window)
        if not is_last:
            hits_df = docs_df.select(document_key().alias("key"), hits.alias("hits"))
            hit_dfs.append(
                materialize(hits_df.filter("size(hits.hit_words) > 0"), "hits")
            )
            index.destroy()

    last_col = unique_column_name(docs_df, f"{output}_last")
    prev_col = unique_column_name(docs_df, f"{output}_earlier")
    arrays = [F.col(last_col)[name] for name in _ARRAY_COLUMNS]
    if hit_dfs:
        docs_df = join_by_document_key(docs_df, _merged(hit_dfs), prev_col)
        prev_arrays = [F.col(prev_col)[name] for name in _ARRAY_COLUMNS]
        arrays = [
            F.coalesce(F.array_union(last, prev), last)
            for last, prev in zip(arrays, prev_arrays)
        ]
    summary = _summarize_contamination(F.col(last_col)["n_words"], *arrays, min_percent)
    return (
        docs_df.withColumn(last_col, hits)
        .withColumn(output, summary)
        .drop(last_col, prev_col)
    )


def drop_contaminated(docs_df: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated; keep the rest unchanged."""
    result_col = unique_column_name(docs_df, "contamination")
    flagged_df = find_contamination(docs_df, benchmark, result_col, **options)
    return flagged_df.filter(~F.col(result_col)["contaminated"]).drop(result_col)
