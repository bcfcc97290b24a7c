import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doclabel.llm import queries, word_cache
from doclabel.llm.byte_bpe import TextEncoder
from doclabel.llm.token_files import (
    DEFAULT_TOKENIZER,
    TokenFileLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpora import (
    documents,
    id_order,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    load_sample_texts,
)
from tests.support import assert_same_rows

FRAGMENTS = [*"  \n\xa0\N{EM SPACE}'.|é語", "'s", "'l", "the", "12", "<|endoftext|>"]
ROWS = make_edge_case_rows() + [(100 + n, generate_text(n, 40)) for n in range(1500)]


def read_tokenizer_definition(name: str) -> str:
    return Path(word_cache.resolve_tokenizer_path(None, name)).read_text("utf-8")


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer_definition(DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_tokenizer_definition(DEFAULT_TOKENIZER))


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def folder(request, spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("tokens") / request.param
    layout = TokenFileLayout(
        request.param, row_group_bytes=32 << 10, page_bytes=16 << 10, page_rows=16
    )
    write_token_files(documents(spark, ROWS), str(path), end_id=7, layout=layout)
    return path


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    encoded = encoder.encode([text.encode() for text in texts]).to_pylist()
    assert encoded == [encode_with_reference(library, text) for text in texts]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoding_matches_reference_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 1000)
    encoder = TextEncoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    for _, text in make_edge_case_rows():
        assert encoder.encode([(text or "").encode()]).to_pylist() == [
            encode_with_reference(tokenizer, text)
        ]


def test_edge_cases_round_trip_in_order_with_contiguous_offsets(spark, folder, library):
    rows = read_token_files(spark, str(folder)).orderBy("start").collect()
    expected = [
        (doc_id, encode_with_reference(library, text) + [7]) for doc_id, text in ROWS
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)
    assert [row.n_tokens for row in rows] == [len(row.ids) for row in rows]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]
    files = sorted(folder.glob("tokens/*.parquet"))
    stored_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert (
        stored_ids == [row.doc_id for row in rows] == sorted(stored_ids, key=id_order)
    )


def test_files_use_configured_encoding_row_groups_and_page_indexes(folder):
    footers = [pq.read_metadata(file) for file in folder.glob("tokens/*.parquet")]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(footers) > 1
    column_chunks = [
        group.column(i) for group in row_groups for i in range(group.num_columns)
    ]
    assert all(
        chunk.has_column_index and chunk.has_offset_index for chunk in column_chunks
    )
    encodings = {
        name
        for c in column_chunks
        if c.path_in_schema.startswith("ids")
        for name in c.encodings
    }
    assert ("RLE_DICTIONARY" in encodings) == (folder.name == "dictionary")
    assert folder.name == "dictionary" or "DELTA_BINARY_PACKED" in encodings


def test_read_token_range_returns_exact_slice(spark, folder):
    def collect_tokens(df) -> list[int]:
        return [token for row in df.orderBy("start").collect() for token in row.ids]

    all_tokens = collect_tokens(read_token_files(spark, str(folder)))
    n_tokens = len(all_tokens)
    for start, end in [
        (0, 1),
        (5, 5),
        (700, n_tokens - 900),
        (n_tokens - 3, n_tokens + 9),
        (n_tokens, n_tokens + 1),
    ]:
        assert (
            collect_tokens(read_token_range(spark, str(folder), start, end))
            == all_tokens[start:end]
        )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, folder):
    filtered_df = (
        read_token_files(spark, str(folder))
        .filter("doc_id = 500")
        .select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,500)" in get_physical_plan(filtered_df)
    assert "ids" not in get_physical_plan(filtered_df)


def test_empty_input(spark, tmp_path):
    write_token_files(documents(spark, []), f"{tmp_path}/none")
    assert read_token_files(spark, f"{tmp_path}/none").collect() == []


def test_query_matches_reference_on_sample_data(spark, data_dir, library):
    start, expected = 0, []
    for doc_id, text in load_sample_texts(data_dir).items():
        ids = encode_with_reference(library, text) + [0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert_same_rows(queries.token_file_checksums(spark, data_dir), expected)
