"""Fast encoding of whole texts with a byte-level BPE vocabulary.

Byte-level BPE never merges across a single space between two other
characters, so a text's ids are those of its space-separated parts. Frequent parts
are looked up in a bounded cache; only new ones are encoded.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# The vocabulary's published split rule.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k"  # <name>.json for tokenizers, <name>.tiktoken with the same ranks
CLEAN_SPACE = re.compile(r"(?<=\S) (?=\S)")
CACHED_PARTS = 500_000


class BytePairEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as ``tokenizers`` does with the vocabulary's JSON file."""

    def __init__(self, folder: str):
        self.reference = Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json"))
        with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.quick = tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.cache: dict[str, bytes | None] = {}

    def _encode_part(self, part: str) -> bytes:
        # Beyond Latin letters, or with a special token's mark, only the reference library decides.
        if max(part, default="") < "ɐ" and "<|" not in part:
            ids = self.quick.encode_ordinary(part)
        else:
            ids = self.reference.encode(part, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of the whole text."""
        parts = text.split(" ")
        try:
            return self._joined(parts)
        except TypeError:  # a part that is empty or touches other white space
            return self._joined(CLEAN_SPACE.split(text), clean=True)

    def _joined(self, parts: list[str], clean: bool = False) -> bytes:
        cache, rest = self.cache, parts[1:]
        first = self._encode_part(parts[0])
        if not clean and parts[0][-1:].isspace():
            raise TypeError
        try:
            return first + b"".join(map(cache.__getitem__, rest))
        except (KeyError, TypeError):
            pass
        if len(cache) > CACHED_PARTS:
            cache.clear()
        found = []
        for part in rest:
            ids = cache.get(part)
            if ids is None and (clean or part not in cache):
                if not clean and (not part or part[0].isspace() or part[-1].isspace()):
                    cache[part] = None
                    raise TypeError
                ids = self._encode_part(" " + part)
                if not clean:
                    cache[part] = ids
            elif ids is None:
                raise TypeError
            found.append(ids)
        return first + b"".join(found)


@lru_cache(maxsize=1)
def encoder(folder: str) -> BytePairEncoder:
    """One encoder per Python worker."""
    return BytePairEncoder(folder)
