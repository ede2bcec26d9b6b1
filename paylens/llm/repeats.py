"""Exact substring deduplication across a corpus using suffix arrays.

The corpus is ordered by ``doc_id``, then by byte offset. A window of ``min_bytes`` duplicates an
earlier one if its longest previous factor is at least that long. A single global suffix array is
infeasible, so suffixes are partitioned by their ``anchors``, which co-locates identical windows:

1. Shuffle only anchors and positions to find candidate runs, whose anchor occurs more than once.
2. Fetch the candidates' bytes and deduplicate identical runs to their first occurrence and a count,
   so even a passage found in a third of all documents is sorted once. Split hot anchors that still
   have too many runs.
3. Build suffix arrays over each anchor's runs, and mark windows with no earlier copy as cleared.
4. Remove from each text the bytes covered by candidate windows that were not cleared.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.anchors import find_anchored_runs, split_run_by_pivot
from paylens.llm.arrays import (
    flatten_values,
    lengths_to_offsets,
    concat_ranges,
    slices,
    find_true_runs,
)
from paylens.llm.corpus import (
    KEY_TYPE,
    join_by_document_key,
    document_key,
    unique_column_name,
)
from paylens.llm.skew import join_skewed_totals
from paylens.llm.staging import Stage, staging, materialize
from paylens.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from paylens.llm.tasks import make_batch_factory, slice_batches, struct_udf

MIN_REPEAT_BYTES = 200
HOT_ANCHOR_THRESHOLD = 256

_SUFFIXES_PER_BATCH = 1 << 12
_WINDOWS_SCHEMA = f"key {KEY_TYPE}, start int, windows int"
_RUNS_SCHEMA = f"{_WINDOWS_SCHEMA}, anchor long, recurs boolean"
_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


def _find_candidate_runs(
    texts: DataFrame, min_bytes: int, stage_result: Stage
) -> DataFrame:
    """Return the ``runs`` whose anchor occurs more than once, for each document that has any."""
    make_batch = make_batch_factory(_RUNS_SCHEMA)

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            text_indices, *run_fields = find_anchored_runs(batch["text"], min_bytes)
            yield make_batch(batch["key"].take(text_indices), *run_fields)

    with staging(texts.sparkSession) as stage:
        runs = stage(texts.mapInArrow(find_runs, _RUNS_SCHEMA))
        anchor_counts = runs.groupBy("anchor").agg(
            F.sum(1 + F.col("recurs").cast("int")).alias("times")
        )
        candidates = join_skewed_totals(
            runs, anchor_counts.filter("times > 1"), "anchor", "semi"
        )
        runs_agg = F.collect_set(F.struct("start", "windows", "anchor"))
        return stage_result(
            candidates.repartition("key").groupBy("key").agg(runs_agg.alias("runs"))
        )


def _deduplicate_by_content(runs: DataFrame, *content_cols: str) -> DataFrame:
    """Deduplicate on ``content_cols``, keeping the earliest row and summing ``copies``."""
    first_occurrence = F.min(F.struct("key", "start", "windows")).alias("first")
    deduplicated = runs.groupBy(*content_cols).agg(
        first_occurrence, F.sum("copies").alias("copies")
    )
    return deduplicated.select(*content_cols, "first.*", "copies")


def _distinct_runs(
    texts: DataFrame, candidates: DataFrame, min_bytes: int
) -> DataFrame:
    def with_bytes(run):
        size = run["windows"] + min_bytes - 1
        return run.withField("bytes", F.substring("text", run["start"] + 1, size))

    runs = texts.join(candidates, "key").select(
        "key", F.inline(F.transform("runs", with_bytes))
    )
    return _deduplicate_by_content(
        runs.withColumn("copies", F.lit(1)), "anchor", "bytes"
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted runs into small batches without splitting an anchor across batches."""
    pending = []
    for batch in batches:
        runs = pa.concat_batches([*pending, batch])
        anchors = runs["anchor"].to_numpy()
        anchor_starts = np.append(0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1)
        for group in slices(
            lengths_to_offsets(runs["windows"].to_numpy())[anchor_starts],
            _SUFFIXES_PER_BATCH,
        ):
            yield runs[anchor_starts[group.start] : anchor_starts[group.stop]]
        pending = [runs[anchor_starts[-1] :]]
    yield from pending


def _deduplicate_by_suffix_array(
    runs: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    make_batch = make_batch_factory(_WINDOWS_SCHEMA)

    def find_cleared_windows(group: pa.RecordBatch) -> pa.RecordBatch:
        key = group["key"]
        group = group.take(
            np.lexsort([group["start"], key.field("tag"), key.field("id")])
        )
        data, offsets = flatten_values(group["bytes"])
        window_counts = group["windows"].to_numpy()
        suffix_starts = concat_ranges(offsets[:-1], window_counts)
        order, lcp = sort_suffixes(data, suffix_starts, min_bytes)
        positions = suffix_starts[order]
        is_duplicate = longest_previous_factors(positions, lcp, min_bytes) > 0
        if not keep_first:
            is_duplicate |= longest_previous_factors(-positions, lcp, min_bytes) > 0
            is_duplicate |= np.repeat(group["copies"].to_numpy() > 1, window_counts)[
                order
            ]
        is_cleared = np.zeros(len(data), bool)
        is_cleared[positions[~is_duplicate]] = True
        starts, ends = find_true_runs(is_cleared)
        run_indices = np.searchsorted(offsets, starts, "right") - 1
        starts_in_doc = (
            group["start"].to_numpy()[run_indices] + starts - offsets[run_indices]
        )
        return make_batch(group["key"].take(run_indices), starts_in_doc, ends - starts)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return filter(len, map(find_cleared_windows, _rebatch_by_anchor(batches)))

    return (
        runs.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(process_partition, _WINDOWS_SCHEMA)
    )


def _refine_runs(runs: DataFrame, min_bytes: int) -> DataFrame:
    """Split each run by its anchor's ``pivot`` and deduplicate the resulting sub-runs."""
    schema = (
        f"{_WINDOWS_SCHEMA}, anchor long, settled boolean, bytes binary, copies long"
    )
    make_batch = make_batch_factory(schema)

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "bytes"):
            rows = []
            for run in batch.to_pylist():
                sub_runs = split_run_by_pivot(
                    run["bytes"], run["anchor"], run["pivot"], min_bytes
                )
                for offset, n_windows, *anchor_fields in sub_runs:
                    content = run["bytes"][offset : offset + n_windows + min_bytes - 1]
                    location = run["key"], run["start"] + offset, n_windows
                    rows.append((*location, *anchor_fields, content, run["copies"]))
            yield make_batch(*zip(*rows))

    return _deduplicate_by_content(
        runs.mapInArrow(split_runs, schema), "anchor", "bytes", "settled"
    )


def _split_hot_anchors(
    runs: DataFrame, min_bytes: int, crowded_runs: int, stage: Stage
) -> DataFrame:
    """Split hot anchors until each is small enough for one suffix array, preserving all windows.

    An anchor near the edge of a very common passage has one distinct run per surrounding context.
    Such anchors are refined iteratively until they are no longer hot, usually in one round.
    """
    completed = []
    runs = runs.withColumn("settled", F.lit(False))
    while True:
        run_counts = runs.filter("not settled").groupBy("anchor").count()
        hot_anchors = stage(run_counts.filter(F.col("count") > crowded_runs))
        if hot_anchors.isEmpty():
            return reduce(DataFrame.unionByName, completed, runs)
        longest_run = F.max_by("bytes", "windows").alias("pivot")
        pivots = stage(
            runs.join(hot_anchors, "anchor", "semi").groupBy("anchor").agg(longest_run)
        )
        completed.append(runs.join(hot_anchors, "anchor", "anti"))
        runs = stage(_refine_runs(runs.join(pivots, "anchor"), min_bytes))


def _marks(
    texts: DataFrame, min_bytes: int, keep_first: bool, crowded_runs: int
) -> DataFrame:
    """Return the candidate runs and their cleared sub-runs for each document with candidates."""
    with staging(texts.sparkSession) as stage:
        candidates = _find_candidate_runs(texts, min_bytes, stage)
        distinct_runs = stage(_distinct_runs(texts, candidates, min_bytes))
        runs = _split_hot_anchors(distinct_runs, min_bytes, crowded_runs, stage)
        cleared = _deduplicate_by_suffix_array(runs, min_bytes, keep_first)
        cleared_agg = F.collect_list(F.struct("start", "windows")).alias("cleared")
        cleared_by_doc = cleared.repartition("key").groupBy("key").agg(cleared_agg)
        candidates_col = F.transform(
            "runs", lambda run: run.dropFields("anchor")
        ).alias("suspect")
        joined = candidates.join(cleared_by_doc, "key", "left")
        return materialize(
            joined.select("key", F.struct(candidates_col, "cleared").alias("marks")),
            "repeats",
        )


def _window_starts(runs: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of every window in ``runs``, relative to the concatenated texts."""
    flat_runs = runs.flatten()
    text_indices = runs.value_parent_indices().to_numpy()
    starts, window_counts = (
        flat_runs.field(name).to_numpy() for name in ("start", "windows")
    )
    return concat_ranges(offsets[text_indices] + starts, window_counts)


def _remove_repeated_spans(
    texts: pa.Array, marks: pa.StructArray, min_bytes: int, whole_characters: bool
):
    data, offsets = flatten_values(texts)
    candidate_runs, cleared_runs = marks.flatten()
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[_window_starts(candidate_runs, offsets)] = True
    is_duplicate[_window_starts(cleared_runs, offsets)] = False
    starts, stops = find_true_runs(is_duplicate)
    text_indices = np.searchsorted(offsets, starts, "right") - 1

    spans: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
    text_starts = offsets[text_indices]
    raw_spans = zip(
        text_indices,
        (starts - text_starts).tolist(),
        (stops + min_bytes - 1 - text_starts).tolist(),
    )
    for i, start, end in raw_spans:
        if spans[i] and start <= spans[i][-1][1]:
            start = spans[i].pop()[0]
        spans[i].append((start, end))

    output_texts = [
        data[start:stop].tobytes() for start, stop in zip(offsets, offsets[1:])
    ]
    for i in np.unique(text_indices):
        if whole_characters:
            spans[i] = _align_to_utf8_boundaries(output_texts[i], spans[i])
        bounds = [0, *(bound for span in spans[i] for bound in span), None]
        output_texts[i] = b"".join(
            output_texts[i][lo:hi] for lo, hi in zip(bounds[::2], bounds[1::2])
        )
    sizes = np.diff(offsets)
    return sizes, sizes - [len(text) for text in output_texts], spans, output_texts


def _align_to_utf8_boundaries(
    text: bytes, spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Shrink spans so that both ends fall on UTF-8 character boundaries."""
    aligned = []
    for start, end in spans:
        while start < end and text[start] & 0xC0 == 0x80:
            start += 1
        while start < end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        if start < end:
            aligned.append((start, end))
    return aligned


def find_repeats(
    docs: DataFrame,
    output_col: str = "repeats",
    min_bytes: int = MIN_REPEAT_BYTES,
    keep_first: bool = True,
    whole_characters: bool = False,
    crowded_runs: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Find the UTF-8 bytes covered by substrings of length ``min_bytes`` that also occur earlier.

    If ``keep_first`` is false, first occurrences are flagged too. Substrings never span documents,
    may overlap their duplicates, and are all matched against the original input. ``output_col`` is
    a struct of ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as byte ranges, and the
    ``kept`` bytes. With ``whole_characters``, partially covered characters are retained, so
    ``kept`` is valid UTF-8.

    Null texts are treated as empty, and null ids sort last. Rows with the same id and text share
    one corpus position: all count as the first occurrence and get the same result. Anchors with
    more than ``crowded_runs`` distinct runs are split across tasks without affecting the result.
    """
    if min_bytes < 2:
        raise ValueError("A repeat must have at least two bytes.")
    texts = docs.select(document_key().alias("key"), F.col("text").cast("binary"))
    marks_col = unique_column_name(docs, f"{output_col}_marks")
    with_marks = join_by_document_key(
        docs, _marks(texts, min_bytes, keep_first, crowded_runs), marks_col
    )
    dedup_udf = struct_udf(
        lambda *cols: _remove_repeated_spans(*cols, min_bytes, whole_characters),
        _RESULT_SCHEMA,
    )
    return with_marks.withColumn(output_col, dedup_udf("text", marks_col)).drop(
        marks_col
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove repeated passages from ``text``, keeping the first occurrence of each.

    Rows whose text is removed entirely are dropped. Other columns are unchanged, as are texts with
    nothing to remove, including null and empty ones.
    """
    repeats_col = unique_column_name(docs, "repeats")
    repeats = F.col(repeats_col)
    with_repeats = find_repeats(docs, repeats_col, min_bytes, whole_characters=True)
    is_unchanged = repeats["n_removed"] == 0
    deduplicated_text = F.when(is_unchanged, F.col("text")).otherwise(
        repeats["kept"].cast("string")
    )
    remaining_docs = with_repeats.filter(
        is_unchanged | (repeats["n_removed"] < repeats["n_bytes"])
    )
    return remaining_docs.withColumn("text", deduplicated_text).drop(repeats_col)
