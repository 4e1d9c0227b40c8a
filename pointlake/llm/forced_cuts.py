"""Byte-level BPE encoding and decoding by way of forced cuts.

Two neighbouring bytes that occur inside no vocabulary token can never end up
in one token, so a text may be cut between them: the fragments are encoded on
their own and their ids concatenated, with the same result as for the whole.
Fragments are short and recur often, so most of them are encoded only once
per task.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

# How byte-level vocabularies of this family divide a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

WIDE_SPACES = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

# Fragments remembered by one Python worker before it starts afresh (about 30 MB).
REMEMBERED = 120_000

NO_MERGE = (1 << 62, 0)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ForcedCutEncoder(dict):
    """Maps each fragment of text (as bytes) to its token ids as little-endian 32-bit integers.

    ``definition`` is the JSON text of a byte-level BPE tokenizer file, with
    ``model.vocab``, ``model.merges`` and ``added_tokens``.
    """

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        spelled = {bytes(letters[c] for c in token): i for token, i in vocab.items() if all(c in letters for c in token)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: data for data, i in spelled.items()} | {i: text.encode() for text, i in self.added.items()}
        self.byte_ids = [spelled.get(bytes([b])) for b in range(256)]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        self.cuts = self.certain_cuts(spelled)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")

    @staticmethod
    def certain_cuts(tokens: Iterable[bytes]) -> np.ndarray:
        """For each pair of bytes (first * 256 + second), whether a text is always cut between them.

        That is so if no token holds the pair. Some places stay whole all the
        same, because ``PIECES`` looks at what stands around them: inside a
        character, after white space, and before an apostrophe.
        """
        joined = np.zeros((256, 256), bool)
        for data in (*tokens, b"'re", b"'ve", b"'ll"):
            codes = np.frombuffer(data, np.uint8)
            joined[codes[:-1], codes[1:]] = True
        joined[:, 0x80:0xC0] = True  # the later bytes of a UTF-8 character
        joined[list(b" \t\n\x0b\x0c\r")] = True
        joined[:, ord("'")] = True
        return ~joined.ravel()

    def __missing__(self, fragment: bytes) -> bytes:
        ids = [i for piece in PIECES.findall(fragment.decode()) for i in self.merged(piece.encode())]
        packed = np.array(ids, "<u4").tobytes()
        if len(fragment) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[fragment] = packed
        return packed

    def merged(self, piece: bytes) -> list[int]:
        """Apply the merges to one piece: the lowest rank first, then the leftmost."""
        ids = [self.byte_ids[b] for b in piece]
        if len(ids) > 100:
            return self.merged_long(ids)
        find = self.merges.get
        ranks = [find(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) is not NO_MERGE:
            i = ranks.index(best)
            new = ids[i] = best[1]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = find((ids[i - 1], new), NO_MERGE)
            if i < len(ranks):
                ranks[i] = find((new, ids[i + 1]), NO_MERGE)
        return ids

    def merged_long(self, ids: list[int]) -> list[int]:
        """The same with a heap, so that time stays near-linear for pieces of any length."""
        following, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting: list[tuple] = []

        def consider(i: int) -> None:
            j = following[i]
            if j < len(ids) and (found := self.merges.get((ids[i], ids[j]))):
                heapq.heappush(waiting, (found[0], i, found[1], ids[i], ids[j]))

        for i in range(len(ids)):
            consider(i)
        while waiting:
            _, i, new, left, right = heapq.heappop(waiting)
            j = following[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j] = new, -1
            following[i] = following[j]
            if following[i] < len(ids):
                before[following[i]] = i
            consider(i)
            if before[i] >= 0:
                consider(before[i])
        return [i for i in ids if i >= 0]

    def encode_plain(self, text: str) -> bytes:
        if WIDE_SPACES.search(text):  # white space that single bytes don't show
            return b"".join([self[piece.encode()] for piece in PIECES.findall(text)])
        data = text.encode()
        if len(data) < 2:
            return self[data] if data else b""
        codes = np.frombuffer(data, np.uint8)
        pairs = codes[:-1].astype(np.uint16) << 8 | codes[1:]
        at = (np.flatnonzero(self.cuts[pairs]) + 1).tolist()
        return b"".join([self[data[i:j]] for i, j in zip([0, *at], [*at, len(data)])])

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, packed as little-endian unsigned 32-bit integers."""
        if not any(token in text for token in self.added):
            return self.encode_plain(text)
        out, end = [], 0
        for special in self.specials.finditer(text):
            out += [self.encode_plain(text[end : special.start()]), np.array(self.added[special[0]], "<u4").tobytes()]
            end = special.end()
        return b"".join([*out, self.encode_plain(text[end:])])

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


def encoder_of(state: dict) -> ForcedCutEncoder:
    """The encoder for a broadcast ``{"definition": ...}``.

    The broadcast value outlives a task, so each Python worker builds one
    encoder and keeps the fragments it remembers.
    """
    if "encoder" not in state:
        state["encoder"] = ForcedCutEncoder(state["definition"])
    return state["encoder"]


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file's text, read where the job is started; by default from ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, definition: str, text_col: str = "text", piece: int = 250) -> DataFrame:
    """``docs`` with ``token_ids`` and ``exact`` in place of its text, for each whole text.

    ``exact`` tells whether the ids decode to the same text again. Null and
    empty texts have no ids. Workers hold the results of ``piece`` texts at a
    time. Columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    others = [c for c in docs.columns if c not in (text_col, "token_ids", "exact")]
    schema = StructType([*(docs.schema[c] for c in others), StructField("token_ids", ArrayType(IntegerType())), StructField("exact", BooleanType())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in batches:
            for rows in (batch.slice(i, piece) for i in range(0, batch.num_rows, piece)):
                texts = [text or "" for text in rows.column(len(others)).to_pylist()]
                packed = [encoder.encode(text) for text in texts]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                exact = pa.array([encoder.decode(ids) == text for ids, text in zip(packed, texts)], pa.bool_())
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], ids, exact], names=[*others, "token_ids", "exact"])

    return docs.select(*others, text_col).mapInArrow(encoded, schema)


def digests(spark: SparkSession, text: Column, definition: str) -> Column:
    """A struct ``n_tokens, ids_sha256, decoded_sha256`` for each whole text.

    The digests are those of the ids as little-endian unsigned 32-bit integers
    and of the UTF-8 text that they decode to. One pass encodes, decodes and
    hashes text by text, so no batch of ids is held in memory.
    """
    shared = spark.sparkContext.broadcast({"definition": definition})

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(shared.value)
        for texts in batches:
            rows = []
            for text in texts:
                packed = encoder.encode(text)
                decoded = encoder.decode(packed).encode()
                rows.append((len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(F.coalesce(text, F.lit("")))
