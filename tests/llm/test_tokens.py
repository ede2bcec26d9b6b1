import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylens.llm.bit_packing import PackedReader, PackedWriter, pack_ids
from paylens.llm.queries import default_encoder
from paylens.llm.token_counts import count_tokens
from paylens.llm.token_store import read_tokens, write_tokens
from paylens.llm.tokens import ID_TYPE, Encoder, get_tokenizer_path
from tests.llm.brute_force import token_ids
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import assert_same_rows

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85  　aZ7'.é日🙂", "'s", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder():
    return default_encoder()


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [encoded_text.tolist() for encoded_text in np.split(ids, offsets[1:-1])]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == [token_ids(text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = ["Two  WORDS,\nor more", " ", ""]
    reference_tokenizer = Tokenizer.from_file(path)
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert encode_texts(Encoder(path, 7), texts) == expected


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_packed_reader_reads_ranges_and_rejects_truncated_file(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1000).astype(ID_TYPE)
    sink = pa.BufferOutputStream()
    writer = PackedWriter(sink, bits, block_ids=128)
    for batch in np.split(ids, [5, 700]):
        writer.append(batch)
    writer.finish()
    data = sink.getvalue()
    assert len(data) == 1024 * bits // 8 + 9 * 8 + 24
    reader = PackedReader(pa.BufferReader(data))
    for start, stop in [(0, 1000), (127, 129), (128, 256), (999, 1000), (1000, 1000)]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="not a complete file"):
        PackedReader(pa.BufferReader(data[:-1]))


def test_pack_ids_is_lsb_first_and_rejects_overflow():
    assert pack_ids(np.array([1, 2, 7]), 3)[:2] == (1 | 2 << 3 | 7 << 6).to_bytes(
        2, "little"
    )
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(np.array([8]), 3)


def test_token_store_returns_all_ids_in_document_order(spark, tmp_path):
    rows = [
        *((n * 7 % 50, generate_text(n, n * 9)) for n in range(50)),
        *EDGE_CASE_ROWS,
    ]
    store_dir = f"{tmp_path}/s"
    write_tokens(make_corpus(spark, rows), store_dir, default_encoder(), block_ids=256)
    stored_rows = read_tokens(spark, store_dir).orderBy("start").collect()

    actual = [
        (row.doc_id, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in stored_rows
    ]
    expected = [(doc_id, token_ids(text)) for doc_id, text in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*doc_ids, None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows[:-1]]),
    ]

    filtered_df = read_tokens(
        spark, store_dir, F.col("doc_id").isin(3, 4, 9007)
    ).orderBy("start")
    assert filtered_df.collect() == [
        row for row in stored_rows if row.doc_id in (3, 4, 9007)
    ]
    with pytest.raises(FileExistsError):
        write_tokens(make_corpus(spark, rows), store_dir, default_encoder())


@pytest.mark.parametrize(("id_type", "tail"), [("<u2", 0), ("<u4", 23)])
def test_count_tokens_handles_documents_spanning_blocks_and_files(
    spark, tmp_path, id_type, tail
):
    lengths = [1, 1, 8, 10, 95, 3, 1, 41]
    # Two adjacent filler IDs contain the separator's byte pattern at an unaligned offset.
    token_stream = [
        token for n in lengths for token in [*[0x0102] * (n - 1), 0x0201]
    ] + [5] * tail
    for file_index, part in enumerate(
        np.split(np.array(token_stream, id_type), [50, 50, 61])
    ):
        part.tofile(tmp_path / f"part {file_index}.bin")
    counts_df = count_tokens(spark, str(tmp_path), 0x0201, id_type, block_tokens=10)
    expected = [(n, sum(lengths[:n]), length, True) for n, length in enumerate(lengths)]
    assert_same_rows(
        counts_df, expected + [(8, sum(lengths), tail, False)] * bool(tail)
    )


def test_count_tokens_rejects_file_with_truncated_id(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="middle of an id"):
        count_tokens(spark, str(tmp_path), 0)
