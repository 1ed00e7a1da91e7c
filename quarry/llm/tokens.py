"""Token ids of whole texts under a byte-level BPE vocabulary, with a cache of encoded words."""

from __future__ import annotations

import base64
import os
import re
import struct

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_WORDS = 1 << 17


def default_vocabulary() -> str:
    """The rank file ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Encoder:
    """Encodes texts to ids, given as little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a rank file: a base64 token and its id per line.
    Texts are cut before spaces, where the pattern never joins two words, and
    each distinct word is encoded once. A space between other white space is no
    such place; those texts are encoded as a whole.
    """

    _inner_space = re.compile(r"\s (?:\s|\Z)")

    def __init__(self, ranks: bytes):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self._bpe = tiktoken.Encoding("bpe", pat_str=PATTERN, special_tokens={},
                                      mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
        self._words: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        ids = self._bpe.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str) -> bytes:
        if self._inner_space.search(text):
            return self._encode(text)
        first, *words = text.split(" ")
        known, out = self._words, [self._encode(first)]
        for word in words:
            ids = known.get(word)
            if ids is None:
                if len(known) >= CACHE_WORDS:
                    known.clear()
                ids = known[word] = self._encode(" " + word)
            out.append(ids)
        return b"".join(out)


_encoders: dict[int, Encoder] = {}


def encoder(ranks: bytes) -> Encoder:
    """This process's encoder for a rank file."""
    key = hash(ranks)
    if key not in _encoders:
        _encoders[key] = Encoder(ranks)
    return _encoders[key]


def read_vocabulary(path: str | None) -> bytes:
    """Content of a rank file, read where the job is started; tasks get it with the job."""
    with open(path or default_vocabulary(), "rb") as f:
        return f.read()
