"""Byte-level BPE: text to token ids with character offsets, and ids back to bytes or text.

The ids are those of a rank file (one base64 token and its rank a line). Texts
are split into words, numbers, punctuation and white space; the ``tokenizers``
library's BPE model merges within each piece. The model works on characters, so
every byte is written as one printable character first, and its offsets are
carried back from bytes to the characters of the text. Prose repeats its words,
so a Python worker keeps the encodings of the pieces it has met.
"""

from __future__ import annotations

import base64
import json
import re
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: how texts are split before merging, in Unicode's classes of letters and numbers
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: the same classes spelled out up to U+024F, the end of the Latin letters, which Python's own matcher handles fast
_LETTER, _NUMBER, _SPACE = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
_LATIN_PATTERN = re.compile(PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{_SPACE}{_LETTER}{_NUMBER}]")
                            .replace(r"\p{L}", f"[{_LETTER}]").replace(r"\p{N}", f"[{_NUMBER}]")
                            .replace(r"\S", f"[^{_SPACE}]").replace(r"\s", f"[{_SPACE}]"))
_BEYOND_LATIN = re.compile("[^\\x00-\u024f]")
#: pieces remembered by a worker, and the longest one worth remembering
KEPT_PIECES = 80_000
KEPT_LENGTH = 48
#: rows are encoded in groups of about so many characters
GROUP_CHARS = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is visible, else the next one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


def merge_model(ranks: dict[bytes, int]) -> str:
    """A merge model, as JSON, that gives the same ids as merging by rank.

    Merging by rank joins any two neighbours whose union is a token, lowest rank
    first; hence every split of every token into two tokens is a merge.
    """
    chars = byte_characters()
    name = {token: "".join(chars[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        splits = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        splits.sort(key=lambda pair: (ranks[pair[0]], ranks[pair[1]]))
        merges += [(name[a], name[b]) for a, b in splits]
    return json.dumps({"vocab": {name[t]: r for t, r in ranks.items()}, "merges": merges})


class Encoder:
    """Encodes texts with one merge model, remembering the pieces it has met."""

    def __init__(self, model: str, offsets: bool):
        from tokenizers import Regex, models, pre_tokenizers

        parts = json.loads(model)
        self.model = models.BPE(vocab=parts["vocab"], merges=[tuple(m) for m in parts["merges"]], ignore_merges=True)
        self.splitter = pre_tokenizers.Split(Regex(PATTERN), "isolated")
        self.characters = dict(enumerate(byte_characters()))
        self.offsets = offsets
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        if _BEYOND_LATIN.search(text):
            return [piece for piece, _ in self.splitter.pre_tokenize_str(text)]
        return _LATIN_PATTERN.findall(text)

    def _learn(self, piece: str) -> None:
        """Remember a piece's token ids; for offsets also how far each token moves on and how many characters it touches."""
        tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.characters))
        if not self.offsets:
            ids = [t.id for t in tokens]
        elif len(tokens) == 1:
            ids = [tokens[0].id, len(piece), len(piece)]
        elif piece.isascii():
            ids = [x for t in tokens for x in (t.id, len(t.value), len(t.value))]
        else:
            # a token's characters are those that hold its first and its last byte
            holder = [i for i, c in enumerate(piece) for _ in c.encode()]
            ends = list(accumulate(len(t.value) for t in tokens))
            starts = [holder[a] for a in [0, *ends[:-1]]]
            ids = [x for token, start, after, end in zip(tokens, starts, [*starts[1:], len(piece)], ends)
                   for x in (token.id, after - start, holder[end - 1] + 1 - start)]
        self.known[piece] = array("I", ids).tobytes()

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes] | None]:
        """For each text its ids and, if asked for, the (start, end) character of each token, as packed uint32."""
        pieces = [self.split(text) for text in texts]
        met = set().union(*pieces)
        if len(self.known) + len(met) > KEPT_PIECES:
            self.known = {}
        for piece in met.difference(self.known):
            self._learn(piece)
        packed = [b"".join(map(self.known.__getitem__, own)) for own in pieces]
        for piece in met:
            if len(piece) > KEPT_LENGTH:
                del self.known[piece]
        return self._places(packed) if self.offsets else (packed, None)

    @staticmethod
    def _places(packed: list[bytes]) -> tuple[list[bytes], list[bytes]]:
        ids, spans = [], []
        for own in packed:
            token, move, width = np.frombuffer(own, dtype="<u4").reshape(-1, 3).T
            start = np.cumsum(move) - move
            ids.append(token.tobytes())
            spans.append(np.column_stack([start, start + width]).astype("<u4").tobytes())
        return ids, spans


@lru_cache(maxsize=2)
def encoder_of(model: str, offsets: bool) -> Encoder:
    return Encoder(model, offsets)


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode(text: Column | str, model: str, offsets: bool = True) -> Column:
    """Token ids of a text column: a struct of ``ids`` and ``spans``, packed little-endian unsigned 32-bit integers.

    ``model`` is what :func:`merge_model` gives. ``spans`` holds the first
    character and the one after the last for each token, so tokens that share a
    character overlap; it is null when ``offsets`` is off. A null or empty text
    has no tokens. Strings that look like special tokens are ordinary text.
    """

    @F.arrow_udf("struct<ids: binary, spans: binary>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(model, offsets)
        for texts in batches:
            for group in _groups(texts):  # each goes out at once, so a batch's tokens are never held together
                ids, spans = encoder.encode(group)
                yield pa.StructArray.from_arrays(
                    [pa.array(ids, pa.binary()), pa.array(spans or [None] * len(ids), pa.binary())], ["ids", "spans"])
        # the worker lives on and may do other work next
        encoder.known = {}
        pa.default_memory_pool().release_unused()

    return encoded(text)


def decode(ids: Column | str, model: str) -> Column:
    """The bytes that packed token ids stand for; null for null ids.

    Single tokens may hold part of a character, so bytes are joined before
    anything reads them as text. Cast the result to string for that.
    """

    back = {c: b for b, c in enumerate(byte_characters())}
    vocab = json.loads(model)["vocab"]
    table = [b""] * (max(vocab.values(), default=-1) + 1)
    for token, rank in vocab.items():
        table[rank] = bytes(back[c] for c in token)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in batches:
            yield pa.array([None if (p := x.as_py()) is None else
                            b"".join(map(table.__getitem__, np.frombuffer(p, dtype="<u4").tolist()))
                            for x in packed], pa.binary())

    return decoded(ids)
