"""Byte-pair encoding (BPE) using backtracking instead of iterative merging.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the BPE
encoding of its own text. This allows a left-to-right search: take the longest piece that is
compatible with the previous one, and backtrack when there is none.
"""

from collections.abc import Mapping
from functools import lru_cache

import ahocorasick

CACHED_PAIRS = 1 << 18


class BacktrackingTokenizer:
    """Tokenizer equivalent to BPE that merges the highest-scoring pair first, leftmost on ties."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            self._automaton.add_word(piece, (len(piece) - 1, piece))
        self._automaton.make_automaton()
        self._shorter = {
            piece: self._longest_prefix(piece) for piece in scores if len(piece) > 1
        }
        self._is_compatible = lru_cache(CACHED_PAIRS)(self._survives_merging)

    def split(self, text: str) -> list[str]:
        """Split ``text`` into pieces. An out-of-vocabulary character becomes its own piece."""
        length = len(text)
        # Matches are ordered by end offset, so the last match for each start is the longest.
        longest_matches = [*text, None]
        for last_index, (offset, piece) in self._automaton.iter(text):
            longest_matches[last_index - offset] = piece

        # Bitset of failed positions. A prefix has only one valid split, so they need no retry.
        failed = bytearray(length // 8 + 1)
        pieces, start, piece = [""], 0, longest_matches[0]
        while start < length:
            if piece is None:
                failed[start >> 3] |= 1 << (start & 7)
                start -= len(pieces[-1])
                piece = self._shorter.get(pieces.pop())
                continue
            end = start + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and self._is_compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                start, piece = end, longest_matches[end]
            else:
                piece = self._shorter.get(piece)
        return pieces[1:]

    def _longest_prefix(self, piece: str) -> str:
        prefixes = (piece[:end] for end in range(len(piece) - 1, 1, -1))
        return next((prefix for prefix in prefixes if prefix in self._scores), piece[0])

    def _survives_merging(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to ``left + right`` reproduces the same pieces."""
        symbols = list(left + right)
        while True:
            pairs = map(str.__add__, symbols, symbols[1:])
            candidates = [
                (-self._scores[p], i) for i, p in enumerate(pairs) if p in self._scores
            ]
            if not candidates:
                return symbols == ([left, right] if left else [right])
            _, i = min(candidates)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
