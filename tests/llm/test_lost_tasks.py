"""Test that operator results are unchanged when each input task fails once midway and is retried."""

import pytest

from paylens.llm.files import create_file
from paylens.llm.near_duplicates import drop_near_duplicates
from paylens.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from paylens.llm.queries import default_encoder
from paylens.llm.repeats import remove_repeats
from paylens.llm.token_store import read_tokens, write_tokens
from tests.llm.corpora import make_corpus, apply_random_edits, generate_text
from tests.support import assert_same_rows, lost_once


def deduplicate(docs, _):
    return remove_repeats(drop_near_duplicates(docs))


def pack(docs, _):
    return assemble_sequences(
        assign_chunks_to_sequences(tokenize_and_chunk(docs, default_encoder()))
    )


def store(docs, folder):
    write_tokens(docs, folder, default_encoder())
    return read_tokens(docs.sparkSession, folder)


@pytest.mark.parametrize("job", [deduplicate, pack, store])
def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path, job):
    rows = [
        (n if n % 3 else None, apply_random_edits(generate_text(n % 4, 150), n, n % 7))
        for n in range(30)
    ]
    docs = make_corpus(spark, rows, 2).select("doc_id", "text")
    assert_same_rows(job(lost_once(docs), f"{tmp_path}/a"), job(docs, f"{tmp_path}/b"))


def test_partial_file_stays_hidden_after_write_failure(tmp_path):
    path = tmp_path / "ids.bin"
    with pytest.raises(ConnectionError), create_file(str(path)) as stream:
        stream.write(b"half")
        raise ConnectionError("executor lost")
    assert all(temp_file.name.startswith(".") for temp_file in tmp_path.iterdir())
    with create_file(f"file:{path}") as stream:
        stream.write(b"whole")
    assert path.read_bytes() == b"whole"
