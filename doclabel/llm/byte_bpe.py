"""Byte-level BPE encoding with the ``tokenizers`` library, cached per distinct word."""

import codecs
import json
import string
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from doclabel.llm.word_cache import AHEAD, BETWEEN, NOWHERE, WordCache, pack_ids

SPACE = ord(" ")
# UTF-8 lead bytes of all non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    The standard byte-level pre-tokenizer always splits at a space before a visible character and at
    punctuation after a letter, so texts are split there. It never splits a run of letters, so those
    go directly to the library's model. For any other tokenizer, texts are encoded unsplit.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._alphabet = _alphabet()
        split_table = _cuts(json.loads(definition))
        self._letters = (
            _get_stable_unicode_letters() if split_table.any() else frozenset()
        )
        self._words = WordCache(split_table, self._encode_word)

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids for each UTF-8 text."""
        return self._words.encode(texts)

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if self._letters and self._letters.issuperset(text.removeprefix(" ")):
            tokens = self._model.tokenize(
                codecs.charmap_decode(word, "strict", self._alphabet)[0]
            )
            return pack_ids([token.id for token in tokens])
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per process."""
    return TextEncoder(definition)


def _cuts(config: dict) -> np.ndarray:
    """Build a lookup table of the allowed split position for each pair of bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_standard_byte_level = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
        )
    )
    split_table = np.full((256, 256), NOWHERE, np.uint8)
    if is_standard_byte_level:
        split_table[
            SPACE, list(set(range(SPACE + 1, 256)) - MULTIBYTE_SPACE_LEAD_BYTES)
        ] = AHEAD
        letters, punctuation = (
            list(s.encode()) for s in (string.ascii_letters, string.punctuation)
        )
        split_table[np.ix_(letters, punctuation)] = BETWEEN
        for token in added_tokens:
            prefixed_bytes = [SPACE, *token["content"].encode()]
            split_table[prefixed_bytes[:-1], prefixed_bytes[1:]] = NOWHERE
    return split_table


def _alphabet() -> str:
    """Map each byte to a character: itself if printable, otherwise the next unused placeholder."""
    characters = set(ByteLevel.alphabet())
    placeholders = iter(
        sorted(character for character in characters if ord(character) > 255)
    )
    return "".join(
        chr(b) if chr(b) in characters else next(placeholders) for b in range(256)
    )


def _get_stable_unicode_letters() -> frozenset[str]:
    """Return the letters already in Unicode 3.2, which Python and ``tokenizers`` classify alike."""
    letters = filter(str.isalpha, map(chr, range(0x10000)))
    return frozenset(
        c for c in letters if unicodedata.ucd_3_2_0.category(c).startswith("L")
    )
