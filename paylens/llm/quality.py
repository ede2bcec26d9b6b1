"""Quality filtering with a byte-level classifier trained on labelled documents."""

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.execution import create_local_table
from paylens.llm import byte_cnn
from paylens.llm.byte_cnn import ByteCnn
from paylens.llm.corpus import select_id_and_text, unique_column_name
from paylens.llm.tasks import struct_udf

MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_BYTES = 32 << 20
TRAINING_STEPS = 400
MIN_SCORE = 0.3


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
):
    """Sample full labelled texts in seeded hash order, selecting rows before shuffling any text."""
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).filter(
        "quality in (0, 1)"
    )
    targets = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    hashed = select_id_and_text(docs).withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    sizes = hashed.select(
        "doc_id", "draw", F.zeroifnull(F.octet_length("text")).alias("size")
    )
    labelled = (
        sizes.filter(F.col("size") <= max_bytes).join(targets, "doc_id").drop("doc_id")
    )
    candidates = labelled.distinct().orderBy("draw").limit(max_rows).collect()
    cumulative_bytes = accumulate(row["size"] for row in candidates)
    sample_rows = [
        row.asDict()
        for row, total in zip(candidates, cumulative_bytes)
        if total <= max_bytes
    ]
    sample_labels = F.broadcast(
        create_local_table(docs.sparkSession, sample_rows, "draw long, label double")
    )
    return (
        hashed.join(sample_labels, "draw")
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteCnn:
    """Train a text quality classifier from ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    The model is fitted on a random sample of untruncated labelled texts, limited to ``max_rows``
    rows and ``max_bytes`` in total. The sample does not depend on the tables' physical layout.
    Null labels and ids are ignored, duplicate rows count once, and conflicting labels are averaged.
    If there are no labels, every text scores 0.5.
    """
    sample = _sample_training_texts(docs, labels, max_rows, max_bytes, seed)
    targets = np.asarray(sample["label"].to_numpy(), np.float64)
    return byte_cnn.train(sample["text"].combine_chunks(), targets, steps, seed)


def score_quality(
    docs: DataFrame,
    model: ByteCnn,
    output_col: str = "quality",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Score the full text of every document, without a shuffle.

    ``output_col`` is a struct of ``score`` (the probability of good quality) and ``accepted``
    (``score >= min_score``). Null texts are scored as empty, and identical texts get equal scores.
    """

    def score_texts(texts):
        scores = model.probabilities(texts)
        return scores, scores >= min_score

    return docs.withColumn(
        output_col, struct_udf(score_texts, "score double, accepted boolean")("text")
    )


def drop_low_quality(
    docs: DataFrame, model: ByteCnn, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    quality_col = unique_column_name(docs, "quality")
    scored = score_quality(docs, model, quality_col, min_score)
    return scored.filter(F.col(quality_col)["accepted"]).drop(quality_col)
