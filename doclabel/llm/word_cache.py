"""Cache token ids per word to avoid tokenizing the same word repeatedly."""

import os
from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

CACHE_BYTES = 40 << 20
ID_TYPE = np.dtype("int32")
# Allowed split position relative to a pair of adjacent bytes.
NOWHERE, BETWEEN, AHEAD = range(3)


def resolve_tokenizer_path(path: str | None, default_name: str) -> str:
    """Return ``path`` if given, otherwise the path to ``default_name`` in ``TOKENIZER_DIR``."""
    if path:
        return str(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a path, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], default_name)


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids into bytes as `ID_TYPE` values."""
    return array(ID_TYPE.char, ids).tobytes()


class WordCache:
    """Splits UTF-8 texts at guaranteed token boundaries and caches each word's token ids.

    ``split_table[a, b]`` specifies whether bytes a and b allow a split `BETWEEN` them or `AHEAD` of
    both. ``encode_word`` returns a word's ids in `pack_ids` format. When the cache exceeds
    `CACHE_BYTES`, the newer half is evicted, since frequent words tend to appear early.
    """

    def __init__(self, split_table: np.ndarray, encode_word: Callable[[bytes], bytes]):
        self._cuts = split_table.ravel()
        self._encode_word = encode_word
        self._words = self._packed = pa.array([], pa.large_binary())

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids for each text."""
        content = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        byte_values = np.frombuffer(content, np.uint8).astype(np.uint16)
        split_types = self._cuts[byte_values[:-1] << 8 | byte_values[1:]]
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[:-2] = split_types == AHEAD
        # Ignore byte pairs that span two texts.
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= split_types == BETWEEN
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)

        _, offsets, ids = self._look_up(words).buffers()
        id_offsets = np.frombuffer(offsets, np.int64)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        id_offsets //= ID_TYPE.itemsize
        return pa.ListArray.from_arrays(
            id_offsets, np.frombuffer(ids, ID_TYPE, id_offsets[-1])
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids. Cached words go first, so misses end the dictionary."""
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = dict_array.dictionary[n_cached:].to_numpy(zero_copy_only=False)
        new_ids = pa.array(list(map(self._encode_word, new_words)), pa.large_binary())
        self._words, self._packed = dict_array.dictionary, pa.concat_arrays(
            [self._packed, new_ids]
        )
        packed_ids = self._packed.take(dict_array.indices[n_cached:])
        while self._words.nbytes + self._packed.nbytes > CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._packed = self._words[:half], self._packed[:half]
        return packed_ids
