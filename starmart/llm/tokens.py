"""Token ids of whole texts, with each distinct word encoded once.

A byte-pair tokenizer splits a text into words, punctuation and white space
before it merges anything, and the ids of a part don't depend on its
neighbours.  So texts are cut where the tokenizer surely cuts them too, only
parts not met before go through the tokenizer, and the ids of the texts are
gathered from the known parts.  The result equals encoding each text whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"

#: Known parts are forgotten beyond this many, so a worker's memory stays bounded.
KNOWN_PARTS = 1_000_000
#: Parts that go through the tokenizer at a time; what it returns takes much more memory than the ids.
ENCODED_PARTS = 10_000
#: Bytes of text that are encoded at a time.
SLICE_BYTES = 4_000_000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The file's content for all executors, which need not see the driver's folders."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


#: Marks a cut.
CUT = "\0"
#: Texts that hold one of these are encoded in one piece: tokens exist for runs of
#: spaces and for spaces that alternate with no-break spaces, as in indented web pages.
UNCUT = (CUT, "  ", " \u00a0 ")
#: Cuts between a letter and a comma or full stop before white space, around a
#: line break between words, and before a space.
CUTS = (
    (r"([a-zß-öø-ÿ])([.,]\s)", f"\\1{CUT}\\2"),
    (r"([a-zß-öø-ÿ.,])\n(\pL)", f"\\1{CUT}\n{CUT}\\2"),
    (r" ", f"{CUT} "),
)


class TextEncoder:
    """Encodes arrays of texts; keeps the ids of the parts it has met."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)  # of each known part's ids, and their end

    def _numbers(self, parts: list[str]) -> np.ndarray:
        """The number of each part; unknown ones are encoded and added."""
        new = list(dict.fromkeys(p for p in parts if p not in self.known))
        if new:
            found = [e.ids for i in range(0, len(new), ENCODED_PARTS) for e in
                     self.tokenizer.encode_batch_fast(new[i:i + ENCODED_PARTS], add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids = np.concatenate([self.ids, flat])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        return np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the number of ids of each text."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if len(self.known) > KNOWN_PARTS:
            self._forget()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = reduce(pc.or_, (pc.match_substring(texts, held) for held in UNCUT))
        cut = pc.if_else(whole, "", texts)
        for pattern, put in CUTS:
            cut = pc.replace_substring_regex(cut, pattern, put) if len(pattern) > 1 \
                else pc.replace_substring(cut, pattern, put)
        parts = pc.split_pattern(cut, CUT)
        ends = np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))
        coded = parts.flatten().dictionary_encode()
        known = self._numbers(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        if pc.any(whole).as_py():
            at = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
            known[ends[at] - 1] = self._numbers(texts.take(pa.array(at)).to_pylist())
        lengths = self.starts[known + 1] - self.starts[known]
        stops = np.cumsum(lengths)
        places = np.repeat(self.starts[known] - (stops - lengths), lengths)
        places += np.arange(len(places))
        return self.ids[places], np.diff(stops[ends - 1], prepend=0)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


def encoder(shared: Broadcast) -> TextEncoder:
    """This worker's encoder, which later tasks of the same worker use again."""
    return _encoder(shared.value)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // size
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)

