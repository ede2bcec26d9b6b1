import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import output_codes, queries
from paylens.llm.language_id import fit_language_id, identify_language
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import collect_as_dict, table

# Synthetic test languages, each defined by its alphabet.
ALPHABETS = dict(
    enumerate(["abcd", "cdef", "efgh", "ijk", "klmn", "opqr", "абвг", "αβγδ"])
)


@pytest.mark.parametrize("n_classes", [2, 3, 4, 6, 7, 16, 50])
def test_codeword_hamming_distance_allows_error_correction(n_classes):
    codewords = output_codes.build_codewords(n_classes)
    assert (np.abs(codewords.sum(axis=0)) < n_classes).all()
    min_distance = (
        (codewords[:, None] != codewords)
        .sum(axis=2)[~np.eye(n_classes, dtype=bool)]
        .min()
    )
    assert 2 * min_distance > codewords.shape[1]
    margins = 3.0 * codewords
    margins[:, : (min_distance - 1) // 2] *= -1
    probabilities = output_codes.decode(
        margins, codewords, np.full(codewords.shape, 1 / codewords.shape[1])
    )
    assert probabilities.argmax(axis=1).tolist() == list(range(n_classes))


def test_identifies_languages_and_flags_ambiguous_or_undetermined_text(spark):
    training_rows = [
        (f"l{n % 8}", generate_text(n, 80, ALPHABETS[n % 8])) for n in range(80)
    ]
    training_rows += [(None, "unlabelled"), ("l0", None), ("no text", "123")]
    model = fit_language_id(table(spark, "lang string, text string", training_rows))
    rows = [
        (n, generate_text(n + 500, 30, alphabet).upper())
        for n, alphabet in ALPHABETS.items()
    ]
    rows += [
        (20, "xyz"),
        (21, "12 + 3 → €"),
        (22, generate_text(0, 500, "ijk") + generate_text(0, 30_000, "opqr")),
    ]
    predictions = collect_as_dict(
        identify_language(make_corpus(spark, rows + EDGE_CASE_ROWS), model),
        "doc_id",
        "language",
    )

    assert [predictions[n].lang for n in ALPHABETS] == [f"l{n}" for n in ALPHABETS]
    assert not any(predictions[n].ambiguous for n in ALPHABETS)
    assert predictions[20].ambiguous and predictions[20].lang in model.languages
    assert predictions[22].lang == "l5"
    assert {tuple(predictions[doc_id]) for doc_id in (21, 9001, 9002, 9003)} == {
        ("und", 0, True)
    }
    assert all(0 <= prediction.score <= 1 for prediction in predictions.values())


@pytest.mark.parametrize(
    ("training", "expected"), [([], "und"), ([("en", "only one")], "en")]
)
def test_handles_fewer_than_two_training_languages(spark, training, expected):
    model = fit_language_id(table(spark, "lang string, text string", training))
    assert (
        identify_language(make_corpus(spark, [(1, "text")]), model)
        .first()
        .language.lang
        == expected
    )


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir).filter("held_out")
    joined_df = predictions_df.join(
        queries.read_input(spark, medium_dir, "documents"), "doc_id"
    )
    assert (
        joined_df.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.95
    )
