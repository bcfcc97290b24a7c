"""Shuffle-free encoding and decoding with a SentencePiece BPE model.

Token ids match the ``sentencepiece`` library, which is used only when loading the model file.
Text is split into pieces by `BacktrackingTokenizer`.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from doclabel.functions.logic import named
from doclabel.llm.backtracking import BacktrackingTokenizer
from doclabel.llm.documents import text_or_empty
from doclabel.llm.word_cache import (
    BETWEEN,
    NOWHERE,
    WordCache,
    pack_ids,
    resolve_tokenizer_path,
)
from doclabel.llm.workers import extend_schema, map_batches

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
CONTINUATION_BYTES = slice(0x80, 0xC0)
# Test text that detects character or whitespace normalisation and missing byte fallback.
NORMALISER_PROBE = (
    " A  \N{LATIN SMALL LIGATURE FI}ne\t\N{FULLWIDTH DIGIT ONE} \U0010fffd\n "
)
# Python's surrogate escapes for invalid UTF-8 bytes. SentencePiece emits one U+FFFD for each.
_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. ``surfaces`` holds each id's UTF-8 text, with plain spaces."""

    surfaces: tuple[bytes, ...]
    piece_scores: tuple[tuple[int, float], ...]
    byte_ids: tuple[int, ...]

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, by default `DEFAULT_MODEL` in the ``TOKENIZER_DIR`` directory.

        It must be a BPE model with byte fallback and no normalisation other than adding a leading
        space. Raises `ValueError` if a test encoding shows otherwise.
        """
        path = resolve_tokenizer_path(path, DEFAULT_MODEL)
        processor = SentencePieceProcessor(model_file=path)
        surfaces, piece_scores, byte_ids = [], [], {}
        for token in range(processor.get_piece_size()):
            piece = processor.id_to_piece(token)
            if processor.is_byte(token):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                byte_ids[surfaces[-1]] = token
            elif processor.is_control(token) or processor.is_unknown(token):
                surfaces.append(processor.decode([token]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                piece_scores.append((token, processor.get_score(token)))
        ordered_byte_ids = tuple(token for _, token in sorted(byte_ids.items()))
        model = cls(tuple(surfaces), tuple(piece_scores), ordered_byte_ids)

        # The first pieces include any user-defined symbols, which bypass BPE merging.
        probe = NORMALISER_PROBE.encode() + b"".join(
            surfaces[t] for t, _ in piece_scores[:2000]
        )
        expected = [processor.encode(probe.decode())]
        if (
            len(byte_ids) != 256
            or _get_codec(model).encode([probe]).to_pylist() != expected
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )
        return model


def encode(
    docs: DataFrame,
    model: PieceModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, without BOS or EOS.

    Null or empty text yields no tokens. Rows with a null or duplicate id are encoded normally.
    ``with_decoded`` adds the output of `decode` without a second Python worker per task.
    """
    texts = docs.select(
        named(id_col).alias("doc_id"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = _get_codec(model).encode(batch["text"].to_pylist())
        encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
        return _decode_batch(encoded, model, "ids") if with_decoded else encoded

    extra_fields = (
        "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    )
    return map_batches(
        texts, encode_batch, extend_schema(texts, ["doc_id"], extra_fields)
    )


def decode(df: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Decode each row's token ids into ``decoded``, replacing any existing column of that name.

    A null array decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    df = df.drop("decoded")
    schema = extend_schema(df, df.columns, "decoded string")
    return map_batches(df, lambda batch: _decode_batch(batch, model, ids_col), schema)


def _decode_batch(
    batch: pa.RecordBatch, model: PieceModel, ids_col: str
) -> pa.RecordBatch:
    codec = _get_codec(model)
    texts = [
        codec.decode(ids.values.drop_null().to_numpy()) if ids.is_valid else ""
        for ids in batch[ids_col]
    ]
    return batch.append_column("decoded", pa.array(texts, pa.string()))


class PieceCodec:
    """A per-process encoder and decoder that holds a model's lookup tables."""

    def __init__(self, model: PieceModel):
        ids = {model.surfaces[token].decode(): token for token, _ in model.piece_scores}
        scores = {
            model.surfaces[token].decode(): score for token, score in model.piece_scores
        }
        self._packed = {piece: pack_ids([token]) for piece, token in ids.items()}
        self._byte_ids = model.byte_ids
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._is_silent = np.array([not surface for surface in model.surfaces])
        self._spaced = {token for piece, token in ids.items() if piece.startswith(" ")}
        self._splitter = BacktrackingTokenizer(scores)
        self._words = WordCache(_cuts(ids), self._encode_word)

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as token ids."""
        marker = SPACE_MARK.encode()
        return self._words.encode(
            [text and b" " + text.replace(marker, b" ") for text in texts]
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids`` to text, stripping the leading space added during encoding."""
        ids = ids[(ids >= 0) & (ids < len(self._surfaces))]
        is_control = self._is_silent[ids]
        # Bytes on either side of a control token must not combine into one character.
        runs = (
            self._surfaces.take(run)
            for run in np.split(ids, np.flatnonzero(is_control))
        )
        text = "".join(_decode_utf8(run.buffers()[2].to_pybytes()) for run in runs)
        return text[1:] if text and ids[is_control.argmin()] in self._spaced else text

    def _encode_word(self, word: bytes) -> bytes:
        pieces = self._splitter.split(_decode_utf8(word))
        return b"".join(
            [self._packed.get(piece) or self._fall_back(piece) for piece in pieces]
        )

    def _fall_back(self, character: str) -> bytes:
        return pack_ids([self._byte_ids[byte] for byte in character.encode()])


@lru_cache(maxsize=1)
def _get_codec(model: PieceModel) -> PieceCodec:
    return PieceCodec(model)


def _cuts(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of safe split points, indexed by byte pair.

    BPE never merges two characters if the byte pair at their boundary appears in no piece.
    """
    split_table = np.full((256, 256), BETWEEN, np.uint8)
    split_table[:, CONTINUATION_BYTES] = NOWHERE
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        split_table[pair] = NOWHERE
    return split_table


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(_INVALID_BYTES)
