"""Token ids in binary files from which single documents can be read.

A folder holds ``dictionary`` (a zstandard dictionary trained on a sample of
documents) and data files.  A data file holds, in ascending order of doc_id:

* the SHA-256 of the dictionary it needs (32 bytes);
* each document's ids as little-endian unsigned 32-bit integers, compressed on
  their own with the shared dictionary, so that short ones compress well too;
* the index: for every document its doc_id (int64), the end of its compressed
  bytes (int64) and its number of ids (int64);
* the number of documents (int64).

Tasks write files under names of their own, and only the files of tasks that
succeeded are listed, so a repeated task leaves at worst an unused file.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.store import open_folder, shared_folder
from starmart.llm.tokens import BYTE_VOCABULARY, TextEncoder, encoder, share_tokenizer, text_slices, vocabulary_path

END_ID = 0
DICTIONARY_BYTES = 64 * 1024
#: The dictionary is trained on the first characters of so many documents.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 1000, 4000
READ_BYTES = 4_000_000


def train_dictionary(docs: DataFrame, tokenizer_json: str) -> bytes:
    """A zstandard dictionary for serialised ids; empty if there is too little text to train one."""
    # The draw moves ids only; then the few drawn texts are read.
    drawn = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).collect()
    sample = docs.where(F.col("doc_id").isin([r.doc_id for r in drawn]) & (F.length("text") > 0)) \
        .select(F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")).toPandas()["text"]
    ids, totals = TextEncoder(tokenizer_json).encode(pa.array(sample, pa.string()))
    parts = [p.astype("<u4").tobytes() for p in np.split(ids, np.cumsum(totals)[:-1])]
    if len(parts) < 100:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:  # the samples hold nothing that repeats
        return b""


def _dictionary(content: bytes):
    return {"dict_data": zstandard.ZstdCompressionDict(content)} if content else {}


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Write the ids of all documents, each with the end id, into ``folder``.

    ``docs`` has ``doc_id`` (no nulls, no value twice) and ``text`` (null: empty).
    Returns one row per file: ``name``, ``first_id``, ``documents``, ``ids`` and
    ``start``, the ids of all documents before the file's.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer)
    dictionary = train_dictionary(docs, shared.value)
    files, path = open_folder(folder)
    with files.open_output_stream(f"{path}/dictionary") as f:
        f.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3, write_content_size=True, **_dictionary(dictionary)).compress
        name, out, index, end = f"{uuid.uuid4().hex}.ids", None, [], 32
        for batch in text_slices(batches):
            if out is None:
                own_files, own_path = open_folder(folder)
                out = own_files.open_output_stream(f"{own_path}/{name}")
                out.write(hashlib.sha256(dictionary).digest())
            ids, totals = encoder(shared).encode(batch["text"])
            ids = np.insert(ids, np.cumsum(totals), END_ID).astype("<u4")
            stops = np.cumsum(totals + 1)
            frames = [pack(ids[a:b].tobytes()) for a, b in zip(stops - totals - 1, stops)]
            out.write(b"".join(frames))
            ends = end + np.cumsum([len(x) for x in frames])
            index.append(np.stack([batch["doc_id"].to_numpy(), ends, totals + 1], axis=1))
            end = int(ends[-1])
        if out is not None:
            index = np.concatenate(index).astype("<i8")
            out.write(index.tobytes() + np.array([len(index)], "<i8").tobytes())
            out.close()
            yield pa.record_batch({"name": [name], "first_id": [int(index[0, 0])], "documents": [len(index)],
                                   "ids": [int(index[:, 2].sum())]})

    written = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id").mapInArrow(write, "name string, first_id long, documents long, ids long")
    rows, start = [], 0
    for r in sorted(written.collect(), key=lambda r: r.first_id):  # one row per file
        rows.append((*r, start))
        start += r.ids
    return spark.createDataFrame(rows, "name string, first_id long, documents long, ids long, start long")


def _open(folder: str, name: str):
    """A data file, its index and a function that unpacks one document."""
    files, path = open_folder(folder)
    with files.open_input_stream(f"{path}/dictionary") as f:
        dictionary = f.read()
    data = files.open_input_file(f"{path}/{name}")
    if data.read_at(32, 0) != hashlib.sha256(dictionary).digest():
        raise ValueError(f"{name} was written with another dictionary")
    n = int(np.frombuffer(data.read_at(8, data.size() - 8), "<i8")[0])
    index = np.frombuffer(data.read_at(24 * n, data.size() - 8 - 24 * n), "<i8").reshape(n, 3)
    return data, index, zstandard.ZstdDecompressor(**_dictionary(dictionary)).decompress


def read_document(folder: str, name: str, doc_id: int) -> np.ndarray:
    """The ids of one document; reads only the index and the document's own bytes."""
    data, index, unpack = _open(folder, name)
    at = int(np.searchsorted(index[:, 0], doc_id))
    if at == len(index) or index[at, 0] != doc_id:
        raise KeyError(doc_id)
    start = int(index[at - 1, 1]) if at else 32
    return np.frombuffer(unpack(data.read_at(int(index[at, 1]) - start, start)), "<u4")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the listed files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["name"].to_pylist(), batch["start"].to_pylist()):
                data, index, unpack = _open(folder, name)
                begins = np.concatenate([[32], index[:-1, 1]])
                starts = start + np.cumsum(index[:, 2]) - index[:, 2]
                parts = np.cumsum(index[:, 1] - begins) // READ_BYTES
                for rows in np.split(np.arange(len(index)), np.flatnonzero(np.diff(parts)) + 1):
                    first = int(begins[rows[0]])
                    block = data.read_at(int(index[rows[-1], 1]) - first, first)
                    sums = [zlib.crc32(unpack(block[begins[i] - first:index[i, 1] - first])) for i in rows]
                    yield pa.record_batch({"doc_id": pa.array(index[rows, 0]), "start": pa.array(starts[rows]),
                                           "n_tokens": pa.array(index[rows, 2]), "ids_crc32": pa.array(sums, pa.int64())})

    spread = files.select("name", "start").repartition(max(1, files.count()), "name")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus's token ids to files and report what the files hold for each document."""
    folder = shared_folder(spark, "token-files")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return read_token_files(write_token_files(docs, folder, vocabulary_path(BYTE_VOCABULARY)), folder)
