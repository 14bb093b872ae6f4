"""Packing of tokenised documents into fixed-length sequences by best-fit decreasing."""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.common import documents, texts, tokenizer_dir

WINDOW = 2048
# Ends every document. It is an ordinary id of the vocabulary.
END_ID = 1
# So many documents, or so much text, are packed together; 2,000 windows or so waste next to nothing.
BLOCK_DOCUMENTS, BLOCK_BYTES = 8192, 1 << 26
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_CACHED_WORDS = 400_000

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


class TokenIds:
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    Byte-level BPE splits a text before each blank that a visible character follows, so the
    ids of a text are those of its blank-separated parts, which mostly are in the cache.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._parts: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self._bpe.encode_ordinary(text), "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        found = [self._whole(first)]
        for part in rest:
            ids = self._parts.get(part)
            if ids is None:
                if not part or part[0].isspace():  # blanks in a row are tokens of their own
                    return self._whole(text)
                if len(self._parts) >= MAX_CACHED_WORDS:
                    self._parts.clear()
                ids = self._parts[part] = self._whole(" " + part)
            found.append(ids)
        return b"".join(found)


_loaded: dict[str, TokenIds] = {}  # by file, for as long as the worker process lives


def _token_ids(ranks_file: str) -> TokenIds:
    if ranks_file not in _loaded:
        _loaded[ranks_file] = TokenIds(ranks_file)
    return _loaded[ranks_file]


def cut_pieces(docs: DataFrame, ranks_file: str, window: int = WINDOW) -> DataFrame:
    """Tokenise documents and cut them into full windows and a last, shorter piece.

    Returns (doc_id, start, length, doc_tokens, ids): ``ids`` holds the piece's token ids as
    little-endian unsigned 32-bit integers, ``start`` the number of the document's ids before
    it. The end id closes each document, so a null or empty text is one piece of length 1.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _token_ids(ranks_file)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encode(text.as_py()) + end
                key, total = doc_id.as_py(), len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    rows.append((key, start, len(piece) // 4, total, piece))
                size += len(ids)
                if size > 16_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return texts(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


class OpenWindows:
    """Windows with room left, in a segment tree over their remaining capacity."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, room: int, by: int) -> None:
        node = self._leaves + room
        while node:
            self._open[node] += by
            node >>= 1

    def put(self, window: int, room: int) -> None:
        if room:
            self._windows[room].append(window)
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The window with the least room of at least ``length``, and that room; it is taken out."""
        node = self._leaves + length
        while not self._open[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._open[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._add(room, -1)
        return self._windows[room].pop(), room


def best_fit(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """(window, offset) for each length, placed longest first into the tightest open window."""
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    open_windows, made = OpenWindows(window), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_windows.take(lengths[i])
        if found is None:
            found, made = (made, window), made + 1
        number, room = found
        places[i] = number, window - room
        open_windows.put(number, room - lengths[i])
    return places


def pack_pieces(pieces: DataFrame, blocks: int, window: int = WINDOW) -> DataFrame:
    """Put pieces of at most ``window`` tokens into sequences of at most ``window`` tokens.

    Pieces are dealt at random into ``blocks`` of about the same size, and each block is packed
    by itself. The other columns of ``pieces`` are kept. Adds
    sequence_id and offset, the place in the sequence, without gaps from 0.
    """
    names = pieces.columns

    def pack(table: pa.Table) -> pa.Table:
        # The order of arrival may differ when a task runs again; the result must not.
        table = table.sort_by([("length", "descending"), *[(name, "ascending") for name in names if name != "length"]])
        places = best_fit(table.column("length").to_pylist(), window)
        first = table.column("_block")[0].as_py() << 32
        return table.select(names).append_column(
            "sequence_id", pa.array([first + number for number, _ in places], pa.int64())
        ).append_column("offset", pa.array([offset for _, offset in places], pa.int64()))

    schema = pieces.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    dealt = pieces.withColumn("_block", F.pmod(F.xxhash64(*names), F.lit(blocks)))
    return dealt.groupBy("_block").applyInArrow(pack, schema)


def ranks_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in the folder of tokenizer files."""
    return os.path.join(tokenizer_dir(folder), "byte_bpe_50k.tiktoken")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Training sequences: every document's tokens in sequences of at most 2,048.

    Returns one row per piece of a document, with its token ids, its sequence and its place
    there. Rows that repeat a doc_id are packed like other documents, a null doc_id stays
    null, and an empty table gives an empty result.
    """
    size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, *map(math.ceil, (size[0] / BLOCK_DOCUMENTS, size[1] / BLOCK_BYTES)))
    return pack_pieces(cut_pieces(docs, ranks_file(tokenizer)), blocks)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of every document, with a checksum in place of the token ids."""
    docs = documents(spark, sf_dir)
    pieces = cut_pieces(docs, ranks_file())
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(pieces, max(1, math.ceil(docs.count() / BLOCK_DOCUMENTS)))
