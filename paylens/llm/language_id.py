"""Language identification by error-correcting output codes over byte n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.execution import collect_bounded
from paylens.llm import output_codes
from paylens.llm.arrays import chunk_rows, flatten_values, lengths_to_offsets, slices
from paylens.llm.tasks import (
    make_batch_factory,
    broadcast_model,
    slice_batches,
    struct_udf,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_MARGIN = 0.5

_GRAM_BYTES = (2, 4)
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_POSITIONS_PER_BATCH = 1 << 16
# An odd 32-bit constant with well-mixed bits: 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Map non-letter ASCII bytes to 0, so an n-gram without letters hashes to feature 0.
_LETTERS = bytes(
    code if code > 127 or chr(code).isalpha() else 0 for code in range(256)
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted model: languages, codewords, per-bit classifiers and per-language loss weights."""

    languages: list[str]
    code: np.ndarray
    bit_weights: np.ndarray
    loss_weights: np.ndarray


def _has_letter(texts: pa.Array) -> np.ndarray:
    matches = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    return matches.to_numpy(zero_copy_only=False)


def _extract_ngram_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of hashed, lower-cased n-grams as (text indices, start offsets, features)."""
    data, offsets = flatten_values(pc.utf8_lower(texts))
    pad_length = max(_GRAM_BYTES) - 1
    letters = np.frombuffer(data.tobytes().translate(_LETTERS), np.uint8)
    padded = np.insert(letters, np.repeat(offsets, pad_length), 0)
    grams = np.ndarray(len(padded) - pad_length, "<u4", padded, strides=(1,))
    text_indices, _, sizes = chunk_rows(
        np.diff(offsets) + pad_length, _POSITIONS_PER_BATCH
    )
    chunk_offsets = lengths_to_offsets(sizes)
    for batch_slice in slices(chunk_offsets, _POSITIONS_PER_BATCH):
        batch_grams = grams[
            chunk_offsets[batch_slice.start] : chunk_offsets[batch_slice.stop]
        ].copy()
        for size in _GRAM_BYTES:
            hashes = (batch_grams & np.uint32(256**size - 1)) * (
                _HASH_MULTIPLIER + np.uint32(2 * size)
            )
            features = (hashes >> (32 - _FEATURE_BITS)).astype(np.intp)
            yield text_indices[batch_slice], chunk_offsets[batch_slice] - chunk_offsets[
                batch_slice.start
            ], features


def _compute_bit_margins(texts: pa.Array, bit_weights: np.ndarray) -> np.ndarray:
    """Compute per-bit log odds for each text, divided by the number of n-grams covering a byte."""
    margins = np.zeros((len(texts), len(bit_weights)))
    for text_indices, starts, features in _extract_ngram_features(texts):
        for bit, weights in enumerate(bit_weights):
            margins[text_indices, bit] += np.add.reduceat(
                weights.take(features, mode="clip"), starts
            )
    return margins / sum(_GRAM_BYTES)


def _sum_by_language(
    labelled: DataFrame, languages: list[str], width: int, count_fn
) -> np.ndarray:
    """Sum the count vectors from ``count_fn(lang_index, texts)`` over each language's texts."""
    schema = "cell long, count long"
    labels = pa.array(languages, pa.string())
    make_batch = make_batch_factory(schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in slice_batches(batches):
            lang_indices = pc.index_in(batch["lang"], labels).to_numpy()
            for lang_index in np.unique(lang_indices).tolist():
                texts = batch["text"].filter(lang_indices == lang_index)
                sums[lang_index] = sums.get(lang_index, 0) + count_fn(lang_index, texts)
        for lang_index, counts in sums.items():
            yield make_batch(
                lang_index * width + np.flatnonzero(counts), counts[counts != 0]
            )

    cells = (
        labelled.mapInArrow(aggregate_partition, schema)
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    result = np.zeros(len(languages) * width)
    result[cells[0].to_numpy()] = cells[1].to_numpy()
    return result.reshape(len(languages), width)


def fit_language_id(docs: DataFrame) -> LanguageIdentifier:
    """Train on the ``text`` of every row with a non-null ``lang``, in two scans without sampling.

    The first scan counts n-grams for the per-bit classifiers. The second measures each bit's
    accuracy per language, which weights its loss during decoding. Tasks emit only aggregates, whose
    size is bounded by ``MAX_LANGUAGES``; exceeding that many languages raises an error.
    """
    text = F.make_valid_utf8("text").alias("text")
    labelled = docs.select(F.col("lang").cast("string"), text).filter(
        "lang is not null"
    )
    language_rows = collect_bounded(
        labelled.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = sorted(row["lang"] for row in language_rows)

    def count_grams(_, texts: pa.Array) -> np.ndarray:
        return sum(
            np.bincount(features, minlength=_NUM_FEATURES)
            for *_, features in _extract_ngram_features(texts)
        )

    counts = _sum_by_language(labelled, languages, _NUM_FEATURES, count_grams)
    counts[:, 0] = 0
    has_text = counts.any(axis=1)
    if has_text.any():
        languages = list(compress(languages, has_text))
        counts = counts[has_text]
    codewords = output_codes.build_codewords(len(languages))
    if len(languages) < 2:
        return LanguageIdentifier(
            languages, codewords, np.empty((0, _NUM_FEATURES)), codewords
        )
    bit_weights = output_codes.bit_weights(counts, codewords)
    bit_weights_bc = broadcast_model(docs.sparkSession, bit_weights)

    def count_correct(lang_index: int, texts: pa.Array) -> np.ndarray:
        correct = (
            _compute_bit_margins(texts, bit_weights_bc.value) * codewords[lang_index]
            > 0
        )[_has_letter(texts)]
        return np.append(correct.sum(axis=0), len(correct))

    training_docs = labelled.filter(F.col("lang").isin(languages))
    accuracy_counts = _sum_by_language(
        training_docs, languages, codewords.shape[1] + 1, count_correct
    )
    loss_weights = output_codes.loss_weights(
        accuracy_counts[:, :-1], accuracy_counts[:, -1]
    )
    return LanguageIdentifier(languages, codewords, bit_weights, loss_weights)


def identify_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    output_col: str = "language",
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Label each full text with the language whose codeword best matches the per-bit predictions.

    ``output_col`` is a struct of ``lang``, its probability (``score``) and ``ambiguous``, which is
    true if the margin over the runner-up is below ``min_margin``. Ties go to the language that
    sorts first. Null texts and texts without letters are labelled ``und``, scored 0 and marked
    ambiguous, as is every text if the model has no languages.
    """
    model_bc = broadcast_model(docs.sparkSession, model)

    def predict(texts: pa.Array):
        fitted = model_bc.value
        # The last two columns are "undetermined" and a placeholder that guarantees a runner-up.
        probs = np.zeros((len(texts), len(fitted.languages) + 2))
        if fitted.languages:
            margins = _compute_bit_margins(texts, fitted.bit_weights)
            probs[:, :-2] = output_codes.decode(
                margins, fitted.code, fitted.loss_weights
            )
        has_letter = _has_letter(texts)
        probs[~has_letter] = 0
        lang_indices = np.where(has_letter, probs.argmax(axis=1), len(fitted.languages))
        second_prob, top_prob = np.sort(probs, axis=1)[:, -2:].T
        labels = pa.array([*fitted.languages, UNDETERMINED]).take(lang_indices)
        return labels, top_prob, (top_prob == 0) | (top_prob - second_prob < min_margin)

    predict_udf = struct_udf(predict, "lang string, score double, ambiguous boolean")
    return docs.withColumn(output_col, predict_udf(F.make_valid_utf8("text")))
