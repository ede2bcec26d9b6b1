import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paylens.llm import queries
from paylens.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    apply_random_edits,
    generate_text,
)
from tests.support import column, collect_as_dict, table

QUERIES = [
    queries.repeated_passages,
    queries.packed_pieces,
    queries.benchmark_contamination,
    queries.stored_token_ids,
    queries.near_duplicate_components,
    queries.nearest_embeddings,
    queries.quality_scores,
    queries.language_model_scores,
    queries.document_languages,
    corpus_pipeline.run,
]


def write_tables(spark, data_dir, document_rows=(), label_rows=(), benchmark_rows=()):
    documents_df = make_corpus(spark, document_rows).withColumns(
        {"lang": F.lit("en"), "n_chars": F.length("text")}
    )
    tables = {
        "documents": documents_df,
        "labels": table(spark, "doc_id long, quality int", label_rows),
        "benchmark": table(spark, "item_id long, text string", benchmark_rows),
        "embeddings": table(spark, "vec_id long, embedding array<float>", []),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty-corpus"))


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


def test_count_tokens_returns_no_rows_for_empty_directory(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), 0).collect() == []


def test_each_pipeline_stage_removes_expected_content(spark, tmp_path):
    passage = generate_text("passage", 60)
    benchmark_text = generate_text("item", 30)
    clean_texts = {n: generate_text(n, 100) for n in range(30)}
    # Synthetic low-quality documents.
    noisy_texts = {
        n: generate_text(n, 60).replace(" ", "$$$ ") for n in range(100, 110)
    }
    injected_texts = {
        200: clean_texts[0],
        201: apply_random_edits(clean_texts[1], 0, 1),
        300: f"{generate_text(300, 80)}<{passage}",
        301: f"{generate_text(301, 80)}>{passage}",
        400: f"{generate_text(400, 80)} {benchmark_text}",
    }
    label_rows = [
        *((n, 1) for n in [*range(20), 9001, 9003, -7]),
        *((n, 0) for n in range(100, 107)),
    ]
    rows = [*(clean_texts | noisy_texts | injected_texts).items(), *EDGE_CASE_ROWS]
    data_dir = write_tables(spark, tmp_path, rows, label_rows, [(1, benchmark_text)])

    results = [queries.read_input(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        results.append(spark.read.parquet(f"{data_dir}/{name}"))
    *document_dfs, sequences_df = results

    assert all(df.dtypes == document_dfs[0].dtypes for df in document_dfs)
    ids_by_stage = [
        set(column(df.filter("doc_id between 0 and 999"), "doc_id"))
        for df in document_dfs
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [set(noisy_texts), {200, 201}, set(), {400}]
    final_texts = collect_as_dict(document_dfs[-1], "doc_id", "text")
    assert (
        final_texts.items()
        >= (
            clean_texts | {300: injected_texts[300], 301: f"{generate_text(301, 80)}>"}
        ).items()
    )
    assert document_dfs[-1].filter("n_chars != length(text)").isEmpty()
    assert {
        doc_id for doc_ids in column(sequences_df, "doc_ids") for doc_id in doc_ids
    } == set(final_texts)
