"""SentencePiece encoding through a table of distinct chunks, and decoding.

No piece of the vocabulary continues past a white-space marker, so each run of
markers with the characters behind it is segmented independently of the rest.
Every distinct chunk is given to the library once; a text's ids are its chunks'
ids in order.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
_CHUNK = re.compile(f"{MARK}+[^{MARK}]*")
#: Chunks a worker remembers, about 10 MB; beyond that the table starts anew.
TABLE_ROWS = 50_000


class ChunkEncoder:
    """Encodes texts as the library does with ``model``, a serialized model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        if any(MARK in name.lstrip(MARK) for name in names):
            raise ValueError("pieces of this vocabulary cross white-space markers")
        if self.library.encode("a  b ") != self.library.encode(f"a{MARK}{MARK}b{MARK}"):
            raise ValueError("this model normalizes white space")
        self.table: dict[str, bytes] = {}

    @staticmethod
    def chunks(text: str) -> list[str]:
        """Chunks without their first marker; the others are written as spaces."""
        if not text:
            return []
        if MARK not in text and "  " not in text and text[0] != " ":
            return text.split(" ")
        marked = MARK + text.replace(" ", MARK)
        return [c[1:].replace(MARK, " ") for c in _CHUNK.findall(marked)]

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit integers, one after the other."""
        chunks = self.chunks(text)
        if new := [c for c in dict.fromkeys(chunks) if c not in self.table]:
            if len(self.table) + len(new) > TABLE_ROWS:
                self.table, new = {}, list(dict.fromkeys(chunks))
            # The library puts the missing first marker back, but not before an empty text.
            for chunk, ids in zip(new, self.library.encode(new, num_threads=1), strict=True):
                self.table[chunk] = np.array(ids if chunk else [self.library.piece_to_id(MARK)], np.int32).tobytes()
        return b"".join(map(self.table.__getitem__, chunks))


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> ChunkEncoder:
    return ChunkEncoder(model)


def _read(model_path: str) -> bytes:
    with open(model_path, "rb") as file:
        return file.read()


def encode(text: Column, model_path: str) -> Column:
    """The ids of a text, as an array of int.

    ``model_path`` is read here and travels with the tasks. Null texts count as
    empty and have no ids.
    """
    model = _read(model_path)

    @F.arrow_udf("array<int>")
    def convert(column: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        return _id_lists([encoder.encode(value.as_py() or "") for value in column])

    return convert(text)


def encode_and_decode(text: Column, model_path: str) -> Column:
    """Struct of ``ids``, as ``encode`` gives them, and ``decoded`` (the text those ids give)."""
    model = _read(model_path)

    @F.arrow_udf("ids array<int>, decoded string")
    def convert(column: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        parts, decoded = [], []
        for text in (value.as_py() for value in column):
            parts.append(ids := encoder.encode(text or ""))
            decoded.append(encoder.library.decode(np.frombuffer(ids, np.int32).tolist()) if ids else "")
        return pa.StructArray.from_arrays([_id_lists(parts), pa.array(decoded, pa.string())], names=["ids", "decoded"])

    return convert(text)


def _id_lists(parts: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32)))
