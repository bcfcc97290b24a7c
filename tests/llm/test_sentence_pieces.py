import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from doclabel.execution import create_local_dataframe
from doclabel.llm import queries
from doclabel.llm.backtracking import BacktrackingTokenizer
from doclabel.llm.sentence_pieces import (
    DEFAULT_MODEL,
    SPACE_MARK,
    PieceCodec,
    PieceModel,
    decode,
    encode,
)
from doclabel.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    load_sample_texts,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    SPACE_MARK,
    "\n",
    "\r",
    "the",
    "ing",
    "a",
    "=",
    "-",
    "<s>",
    "é",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(None, DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


def apply_bpe_merges(text: str, scores: dict[str, int]) -> list[str]:
    symbols = list(text)
    while merge_positions := [
        i for i in range(len(symbols) - 1) if symbols[i] + symbols[i + 1] in scores
    ]:
        best_pos = max(
            merge_positions, key=lambda i: scores["".join(symbols[i : i + 2])]
        )
        symbols[best_pos : best_pos + 2] = ["".join(symbols[best_pos : best_pos + 2])]
    return symbols


@settings(max_examples=400, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5), st.integers(0, 4), min_size=1
    ),
    st.text("abc", max_size=40) | st.text("ab", max_size=40),
)
def test_backtracking_matches_bpe_for_any_vocabulary_and_tied_scores(scores, text):
    assert BacktrackingTokenizer(scores).split(text) == apply_bpe_merges(text, scores)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
)
def test_batch_encode_matches_sentencepiece(codec, library, texts):
    encoded = codec.encode([text.encode() for text in texts]).to_pylist()
    assert encoded == [library.encode(text) for text in texts]


def test_encode_matches_sentencepiece_for_repeated_spaces_and_all_pieces(
    codec, library, model
):
    texts = [" " * n + suffix for n in range(70) for suffix in ("", "the")]
    texts += [model.surfaces[token].decode() for token, _ in model.piece_scores]
    assert codec.encode(
        [text.encode() for text in texts]
    ).to_pylist() == library.encode(texts)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.integers(0, 300) | st.integers(0, 31_999) | st.sampled_from([1, 198, 172])
    )
)
def test_decode_matches_sentencepiece(codec, library, ids):
    assert codec.decode(np.array(ids, np.int32)) == (library.decode(ids) or "")


def test_encodes_and_decodes_edge_cases_without_shuffle(spark, model, library):
    result = decode(encode(documents(spark, make_edge_case_rows()), model), model)
    encoded = [
        (doc_id, library.encode(text or "")) for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(
        result, [(doc_id, ids, library.decode(ids) or "") for doc_id, ids in encoded]
    )
    assert "Exchange" not in get_physical_plan(result)


def test_decode_skips_null_and_out_of_range_ids(spark, model, library):
    word_ids = library.encode("word")
    df = create_local_dataframe(
        spark, [(None, 1), ([None, *word_ids, 40_000, -1], 2)], "ids array<int>, n int"
    )
    assert_same_rows(decode(df, model).select("n", "decoded"), [(1, ""), (2, "word")])


def test_empty_input(spark, model):
    assert decode(encode(documents(spark, []), model), model).collect() == []


def test_query_matches_sentencepiece_on_sample_data(spark, data_dir, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = {
        doc_id: library.encode(text)
        for doc_id, text in load_sample_texts(data_dir).items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids) or ""),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_same_rows(queries.sentence_piece_digests(spark, data_dir), expected)
