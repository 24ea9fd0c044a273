"""Byte-pair encoding of whole texts and decoding of token ids.

A text is cut into chunks (a word with its leading space, or white space), and each
chunk is merged on its own: a priority queue holds the merge rank of every adjacent
pair of a doubly linked list of symbols; the lowest rank is merged first, and entries
whose symbols have changed since are skipped. Decoding concatenates the vocabulary's
byte strings.

The vocabulary is the JSON file of a byte-level BPE tokenizer. It has a fixed size, is
read once by Spark's driver and broadcast; texts are encoded where they lie, without a
shuffle, one text at a time.

Defined results: a NULL text is encoded as an empty one (no ids, empty string); a
special token's string inside a text becomes that token; repeated rows give repeated
results; other columns are kept unless their name is taken by a result column.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# White space as Unicode defines it; Python's own \s also holds four control characters.
WHITE = "\t-\r \x85\xa0" + "".join(map(chr, (0x1680, 0x2000, ord("-"), 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
CHUNK = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# The split pattern of byte-level BPE vocabularies, for one chunk without inner white space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+")
# Bits that hold a token id and a place in a chunk.
ID, PLACE = 20, 40
BATCH_ROWS = 1000  # texts whose ids are held at once


def printable_bytes() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Vocabulary:
    """Token ids, merge ranks and byte strings of a byte-level BPE tokenizer."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        ids = spec["model"]["vocab"]
        byte_of = {c: b for b, c in printable_bytes().items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.byte_ids = [ids[c] for _, c in sorted(printable_bytes().items())]
        # pair of ids in one number -> rank and merged id in one number
        self.merges = {ids[a] << ID | ids[b]: rank << ID | ids[a + b] for rank, (a, b) in enumerate(pairs)}
        self.specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        strings = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        strings |= {i: token.encode() for token, i in self.specials.items()}
        self.strings = [strings.get(i, b"") for i in range(max(strings) + 1)]


def merge_symbols(symbols: list[int], merges: dict[int, int]) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost among equals, until none can be."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    # an entry holds rank, merged id and place; the rank is unique to a pair of symbols
    queue = [merges[pair] << PLACE | i for i in range(n - 1) if (pair := symbols[i] << ID | symbols[i + 1]) in merges]
    heapify(queue)
    while queue:
        entry = heappop(queue)
        i, found = entry & (1 << PLACE) - 1, entry >> PLACE
        j = after[i]
        if j >= n or symbols[i] < 0 or merges.get(symbols[i] << ID | symbols[j]) != found:
            continue  # stale: one of the two has been merged meanwhile
        symbols[i] = merged = found & (1 << ID) - 1
        symbols[j] = -1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (pair := merged << ID | symbols[k]) in merges:
                heappush(queue, merges[pair] << PLACE | i)
        if (h := before[i]) >= 0 and (pair := symbols[h] << ID | merged) in merges:
            heappush(queue, merges[pair] << PLACE | h)
    return [s for s in symbols if s >= 0]


def packed_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class Encoder(dict):
    """Maps chunks to their ids as little-endian 32-bit bytes; remembers a bounded number of them."""

    REMEMBERED = 800_000

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.special = re.compile("|".join(map(re.escape, sorted(vocabulary.specials, key=len, reverse=True)))) if vocabulary.specials else None

    def __missing__(self, chunk: str) -> bytes:
        pieces = PIECE.findall(chunk)
        if len(pieces) > 1:
            packed = b"".join(map(self.__getitem__, pieces))
        else:
            v = self.vocabulary
            packed = packed_ids(merge_symbols([v.byte_ids[b] for b in chunk.encode()], v.merges))
        if len(self) >= self.REMEMBERED:
            self.clear()
        if len(chunk) <= 64:
            self[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit bytes."""
        parts, at = [], 0
        for m in self.special.finditer(text) if self.special else ():
            parts += map(self.__getitem__, CHUNK.findall(text[at : m.start()]))
            parts.append(packed_ids([self.vocabulary.specials[m[0]]]))
            at = m.end()
        parts += map(self.__getitem__, CHUNK.findall(text[at:] if at else text))
        return b"".join(parts)


def decode(packed: bytes, vocabulary: Vocabulary) -> str:
    """Concatenate the byte strings of packed ids; broken characters become U+FFFD."""
    return b"".join(map(vocabulary.strings.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode(errors="replace")


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text", digests_only: bool = False) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (array of int), or digests of the ids and the decoded text.

    With ``digests_only`` the columns are ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian 32-bit integers) and ``decoded_sha256`` (of the text decoded from them).
    """
    added = {"n_tokens": "long"} | ({"ids_sha256": "string", "decoded_sha256": "string"} if digests_only else {"token_ids": "array<int>"})
    docs = docs.withColumnRenamed(text, "_text") if text in added else docs
    text = "_text" if text in added else text
    rest = [c for c in docs.columns if c.lower() not in added and (c != text or not digests_only)]
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_path))
    fields = docs.select(*rest)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields.schema] + [f"{k} {v}" for k, v in added.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        encoder = Encoder(vocabulary)
        for batch in (whole.slice(first, BATCH_ROWS) for whole in batches for first in range(0, whole.num_rows, BATCH_ROWS)):
            counts, first, second = [], [], []
            for value in batch.column(batch.schema.names.index(text)):
                packed = encoder.encode(value.as_py() or "")
                counts.append(len(packed) // 4)
                if digests_only:
                    first.append(hashlib.sha256(packed).hexdigest())
                    second.append(hashlib.sha256(decode(packed, vocabulary).encode()).hexdigest())
                else:
                    first.append(np.frombuffer(packed, "<i4"))
            columns = [batch.column(batch.schema.names.index(c)) for c in rest]
            results = [pa.array(counts, pa.int64())]
            results += [pa.array(first, pa.string()), pa.array(second, pa.string())] if digests_only else [pa.array(first, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns + results, names=rest + list(added))

    return docs.select(*dict.fromkeys([*rest, text])).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids: str = "token_ids") -> DataFrame:
    """Replace an id column with the column ``decoded_text``; NULL ids give an empty string."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_path))
    rest = [c for c in encoded.columns if c not in (ids, "decoded_text")]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*rest).schema] + ["decoded_text string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode(np.array(x.as_py() or [], "<u4").tobytes(), shared.value) for x in batch.column(batch.schema.names.index(ids))]
            columns = [batch.column(batch.schema.names.index(c)) for c in rest]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=[*rest, "decoded_text"])

    return encoded.select(*rest, ids).mapInArrow(run, schema)
