"""Byte-level BPE with a published rank file.

`Encoder` gives a text's token ids exactly as encoding every match of the split
pattern separately would. Its speed comes from one fact about the pattern: no
match continues past a non-space character into white space. A text can
therefore be cut before every space that follows a non-space character, and the
pieces, mostly single words, are looked up in a cache.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken

# Split pattern of the published vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE_AFTER_WORD = re.compile(r"(?<=\S) ")
# A space after white space is where a text must not be cut.
_WHITE = [c for c in map(chr, range(0x3001)) if c.isspace()]
_UNCUT = [c + " " for c in _WHITE]
_UNCUT_ASCII = [c for c in _UNCUT if c.isascii()]


class _Pieces(dict):
    """Token ids of a space and the piece after it, as little-endian 32-bit integers."""

    # Bounds the cache to roughly 100 MB; the oldest pieces are the most frequent.
    LIMIT = 400_000

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(" " + piece)
        if len(piece) <= 40 and len(self) < self.LIMIT:
            self[piece] = ids
        return ids


class Encoder:
    def __init__(self, ranks: dict[bytes, int]):
        self._bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens: list[bytes] = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._pieces = _Pieces(self._plain)

    def _plain(self, text: str) -> bytes:
        return np.array(self._bpe.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of `text` as little-endian unsigned 32-bit integers."""
        if any(map(text.__contains__, _UNCUT_ASCII if text.isascii() else _UNCUT)):
            first, *rest = _SPACE_AFTER_WORD.split(text)
        else:
            first, *rest = text.split(" ")
        found = b"".join(map(self._pieces.__getitem__, rest))
        return self._plain(first) + found if first else found


@lru_cache(maxsize=2)
def load_encoder(rank_file: str) -> Encoder:
    """The encoder of a rank file (one base64 token and its rank per line),
    kept for the life of the process."""
    with open(rank_file, "rb") as lines:
        return Encoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})
