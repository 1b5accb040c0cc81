"""Packing documents into training sequences of a fixed length, best fit first.

Best-fit decreasing takes pieces from long to short and puts each into the
fullest sequence it still fits.  The result depends only on how many pieces
there are of each length, so the packing is planned on that small table:
sequences with equal room are kept as runs, a segment tree over the possible
rooms finds the tightest one in logarithmic time, and pieces of equal length are
placed a run at a time.  The plan has a few thousand steps whatever the size of
the corpus.  Spark then numbers the pieces from long to short, and each looks up
its place by its number.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.store import materialised
from starmart.llm.tokens import WORD_VOCABULARY, encoder, share_tokenizer, text_slices, vocabulary_path
from starmart.operators.keys import number_rows

SEQUENCE_TOKENS = 2048
END_ID = 0


class Rooms:
    """Open sequences by the room left in them, with a segment tree over the rooms."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.size)  # whether any room below this tree node is open
        self.runs: list[deque[tuple[int, int]]] = [deque() for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = self.size + room
        self.used[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if count and room:
            self.runs[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].popleft()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The smallest open room of at least ``length``."""
        node = self.size + length
        if self.used[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.used[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.used[2 * node] else 2 * node + 1
                return node - self.size
            node //= 2
        return None


class Step(NamedTuple):
    """Pieces numbered from ``start`` on fill sequences from ``sequence`` on, ``each`` to a sequence."""

    start: int
    length: int
    sequence: int
    each: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int) -> tuple[list[Step], int]:
    """Best-fit-decreasing steps for ``counts`` pieces of each length, and the number of sequences."""
    rooms, steps, start, sequences = Rooms(capacity), [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = rooms.tightest(length)
            if room is None:  # open as many sequences as these pieces need
                room, first = capacity, sequences
                count = -(-left // (capacity // length))
                sequences += count
            else:
                first, count = rooms.take(room)
            each = room // length
            steps.append(Step(start, length, first, each, capacity - room))
            placed = min(left, count * each)
            full, rest = divmod(placed, each)
            rooms.add(room - each * length, first, full)
            rooms.add(room - rest * length, first + full, int(rest > 0))
            rooms.add(room, first + full + int(rest > 0), count - full - int(rest > 0))
            start, left = start + placed, left - placed
    return steps, sequences


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``keys`` tell the pieces apart and break ties.  Lengths beyond ``capacity``
    or below 1 raise an error.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(n is None or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    steps = np.array(plan_packing(counts, capacity)[0], np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch["place"].to_numpy() - 1
            start, length, sequence, each, offset = steps[np.searchsorted(steps[:, 0], place, "right") - 1].T
            row = {n: batch[n] for n in batch.schema.names if n != "place"}
            yield pa.record_batch(row | {"sequence_id": pa.array(sequence + (place - start) // each),
                                         "offset": pa.array(offset + (place - start) % each * length)})

    numbered, _ = number_rows(pieces, [F.col("length").desc(), *map(F.col, keys)], "place")
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Each document's token ids and the end id, cut into pieces only where longer than ``capacity``.

    Columns: ``doc_id``, ``piece``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` and, unless left out, ``ids``.  Null texts are empty.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, totals = encoder(shared).encode(batch["text"])
            ends = np.cumsum(totals)
            ids = np.insert(ids, ends, END_ID).astype("<u4")
            totals = totals + 1
            doc_starts = np.cumsum(totals) - totals
            parts = -(-totals // capacity)
            doc = np.repeat(np.arange(len(batch)), parts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
            length = np.minimum(capacity, totals[doc] - piece * capacity)
            at = doc_starts[doc] + piece * capacity
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at, at + length)]
            row = {"doc_id": batch["doc_id"].take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                   "start": pa.array(piece * capacity), "length": pa.array(length), "ids_crc32": pa.array(sums, pa.int64())}
            if with_ids:
                row["ids"] = pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids, pa.int32()))
            yield pa.record_batch(row)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def packed_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """All pieces of ``docs`` with their ids and their place in a training sequence."""
    pieces = materialised(token_pieces(docs, tokenizer, capacity), "token-pieces")
    places = pack(pieces.select("doc_id", "piece", "length"), capacity).drop("length")
    return pieces.join(places, ["doc_id", "piece"])


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack(materialised(token_pieces(docs, vocabulary_path(WORD_VOCABULARY), with_ids=False), "token-pieces"))
