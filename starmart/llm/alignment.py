"""Aligning the tokens of two tokenizers over the same text.

Both tokenizers' tokens cover the same bytes.  For each token's start, an as-of
merge finds the covering token of the other side; both directions together give
all overlapping pairs.  Where two overlapping tokens end at the same byte, a
group ends: it holds the shortest stretches of tokens that cover equal bytes.
All tokens of a group are linked across the sides, and a pair of ids counts by
how many documents link it, which shows what one vocabulary's token usually
becomes in the other.

Neither tokenizer makes tokens that run from other characters into a space, or
from a letter into a full stop, comma or line break.  So texts are cut there,
and each distinct stretch is aligned once per worker.  The result equals
aligning every text whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.store import materialised
from starmart.llm.tokens import BYTE_VOCABULARY, CUT, CUTS, ENCODED_PARTS, text_slices, vocabulary_path

PIECE_VOCABULARY = "piece_bpe_32k.model"
#: Beyond this many stretches, or linked pairs of ids in them, a worker keeps those that most slices of text had.
KNOWN_PARTS = 300_000
KNOWN_LINKS = 3_000_000
#: Bytes of text that are searched for new stretches at a time.
SEARCHED_BYTES = 2_000_000
#: Bytes of text whose links are gathered at a time; they take much more memory than the text.
LINKED_BYTES = 1_000_000
#: Pairs of ids whose document counts are sent to the workers at a time.
PAIRS_AT_ONCE = 2_000_000
#: Cuts around punctuation and line breaks, and before a space after a character that is no white space.
PART_CUTS = (*CUTS[:2], (r"([^\s\v\x{85}\x1c-\x1f\p{Z}\x00]) ", f"\\1{CUT} "))
SPACE = "▁"

SIZES = ("n_a", "n_b", "n_groups", "n_links")
LINKED = "doc_id long, groups string, " + ", ".join(f"{s} long" for s in SIZES) + ", a array<int>, b array<int>, times array<int>"


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for: printable ones themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _flat(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.int64, int(lengths.sum())), lengths


def _joined(texts: pa.Array, lengths: np.ndarray, by: str) -> pa.Array:
    """Consecutive texts joined, so many at a time."""
    ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(ends, texts), pa.scalar(by, pa.large_string()))


class Aligner:
    """Aligns texts; keeps what it found for the stretches it has met."""

    def __init__(self, tokenizer_json: str, model: bytes):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=model)
        value = byte_level_alphabet()
        tokens = (self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size()))
        self.a_bytes = [bytes(value.get(c, 0) for c in t) for t in tokens]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.a_width = np.array(list(map(len, self.a_bytes)))
        self.b_width = np.array(list(map(len, self.b_bytes)))
        self.known: dict[str, int] = {}
        self.slices = np.zeros(0, np.int32)  # how many slices of text had the stretch
        self.sizes = np.zeros((0, len(SIZES)), np.int64)
        self.whole = np.zeros(0, bool)  # both sides' tokens spell the stretch
        self.groups = pa.array([], pa.large_string())
        self.links = np.zeros(0, np.int64)  # the linked pairs of ids, stretch by stretch
        self.times = np.zeros(0, np.int64)
        self.ends = np.zeros(1, np.int64)

    def _forget_rare(self) -> None:
        """Keeps the half of the stretches that most slices had, with half of the links at most."""
        kept, count = np.argsort(-self.slices, kind="stable")[:KNOWN_PARTS // 2], np.diff(self.ends)
        kept = np.sort(kept[np.cumsum(count[kept]) <= KNOWN_LINKS // 2])
        words, at = list(self.known), _ranges(self.ends[kept], count[kept])
        self.known = {words[i]: n for n, i in enumerate(kept.tolist())}
        self.slices = self.slices[kept] // 2  # so that words of earlier texts give way to those of later ones
        self.sizes, self.whole, self.groups = self.sizes[kept], self.whole[kept], self.groups.take(pa.array(kept))
        self.links, self.times = self.links[at], self.times[at]
        self.ends = np.concatenate([[0], np.cumsum(count[kept])])

    def _encoded(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Both sides' ids and how many each part has, and which parts they spell; others have no ids."""
        found_a = [e.ids for e in self.a.encode_batch_fast(parts, add_special_tokens=False)]
        # The tokenizer adds a space at the start; where the part has none, a line break keeps them apart.
        found_b = self.b.encode([p[1:] if p[:1] == " " else "\n" + p for p in parts], num_threads=1)
        for i, p in enumerate(parts):
            if p == " ":  # the tokenizer adds its space only before text
                found_b[i] = [self.b.piece_to_id(SPACE)]
            elif p[:1] != " ":
                found_b[i] = found_b[i][2:]
        sizes = pc.binary_length(pa.array(parts, pa.large_string())).to_numpy()
        text = "".join(parts).encode()
        (a, a_lengths), (b, b_lengths) = _flat(found_a), _flat(found_b)
        owner_a, owner_b = (np.repeat(np.arange(len(parts)), n) for n in (a_lengths, b_lengths))
        whole = (np.bincount(owner_a, self.a_width[a], len(parts)) == sizes) & (np.bincount(owner_b, self.b_width[b], len(parts)) == sizes)
        if whole.all() and b"".join(map(self.a_bytes.__getitem__, a.tolist())) == b"".join(map(self.b_bytes.__getitem__, b.tolist())) == text:
            return a, a_lengths, b, b_lengths, whole
        whole = np.array([b"".join(map(self.a_bytes.__getitem__, x)) == b"".join(map(self.b_bytes.__getitem__, y)) == p.encode()
                          for p, x, y in zip(parts, found_a, found_b)], bool)
        return a[whole[owner_a]], a_lengths * whole, b[whole[owner_b]], b_lengths * whole, whole

    def _group_numbers(self, a: np.ndarray, a_lengths: np.ndarray, b: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each token's group, counted over all stretches."""
        def tokens(ids: np.ndarray, lengths: np.ndarray, width: np.ndarray, name: str) -> pd.DataFrame:
            end = np.cumsum(width[ids])
            return pd.DataFrame({"part": np.repeat(np.arange(len(lengths)), lengths), "start": end - width[ids],
                                 name: np.arange(len(ids)), f"{name}_end": end})

        left, right = tokens(a, a_lengths, self.a_width, "a"), tokens(b, b_lengths, self.b_width, "b")
        overlaps = pd.concat([pd.merge_asof(left, right, on="start", by="part"), pd.merge_asof(right, left, on="start", by="part")])
        last = overlaps[overlaps["a_end"] == overlaps["b_end"]]
        numbers = []
        for side, size in (("a", len(a)), ("b", len(b))):
            ends = np.zeros(size, np.int64)
            ends[last[side].to_numpy()] = 1
            numbers.append(np.cumsum(ends) - ends)
        return numbers[0], numbers[1]

    def _add(self, parts: list[str]) -> None:
        a, a_lengths, b, b_lengths, whole = self._encoded(parts)
        in_a, in_b = self._group_numbers(a, a_lengths, b, b_lengths)
        groups = int(in_a[-1]) + 1 if len(a) else 0
        sizes_a, sizes_b = np.bincount(in_a, minlength=groups), np.bincount(in_b, minlength=groups)
        owner = np.zeros(groups, np.int64)
        owner[in_a] = np.repeat(np.arange(len(parts)), a_lengths)
        per_part = np.bincount(owner, minlength=len(parts))
        text = pc.binary_join_element_wise(
            _joined(pa.array(a).cast(pa.large_string()), sizes_a, ","), _joined(pa.array(b).cast(pa.large_string()), sizes_b, ","),
            pa.scalar("|", pa.large_string()))
        self.groups = pa.concat_arrays([self.groups, _joined(text, per_part, ";")])

        # Equal ids of a group are linked together, so even a long group has few pairs.
        ids_a, times_a = np.unique(in_a * len(self.a_bytes) + a, return_counts=True)
        ids_b, times_b = np.unique(in_b * len(self.b_bytes) + b, return_counts=True)
        group_a, kinds_b = ids_a // len(self.a_bytes), np.bincount(ids_b // len(self.b_bytes), minlength=groups)
        partners = kinds_b[group_a]
        at_b = _ranges((np.cumsum(kinds_b) - kinds_b)[group_a], partners)
        links = np.repeat(ids_a % len(self.a_bytes), partners) * len(self.b_bytes) + ids_b[at_b] % len(self.b_bytes)
        times, of_part = np.repeat(times_a, partners) * times_b[at_b], np.repeat(owner[group_a], partners)
        per_link = np.zeros(len(parts), np.int64)
        np.add.at(per_link, of_part, times)
        self.sizes = np.concatenate([self.sizes, np.stack([a_lengths, b_lengths, per_part, per_link], axis=1)])
        self.slices = np.concatenate([self.slices, np.zeros(len(parts), np.int32)])
        self.whole = np.concatenate([self.whole, whole])
        self.links, self.times = np.concatenate([self.links, links]), np.concatenate([self.times, times])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.bincount(of_part, minlength=len(parts)))])
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))

    def parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of each stretch of the texts, how many a text has, and which texts have tokens."""
        if len(self.known) > KNOWN_PARTS or len(self.links) > KNOWN_LINKS:
            self._forget_rare()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        filled = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
        texts = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
        uncut = pc.match_substring(texts, CUT)
        cut = pc.if_else(uncut, "", texts)
        for pattern, put in PART_CUTS:
            cut = pc.replace_substring_regex(cut, pattern, put)
        split = pc.split_pattern(cut, CUT)
        lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        held = texts.filter(uncut).to_pylist()
        new = list(dict.fromkeys(w for w in [*words, *held] if w not in self.known))
        for i in range(0, len(new), ENCODED_PARTS):
            self._add(new[i:i + ENCODED_PARTS])
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        self.slices[numbers] += 1
        found = numbers[coded.indices.to_numpy()]
        found[(np.cumsum(lengths) - lengths)[uncut.to_numpy(zero_copy_only=False)]] = [self.known[t] for t in held]
        return found, lengths, filled & np.logical_and.reduceat(self.whole[found], np.cumsum(lengths) - lengths)

    def slices_with_parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """The batches' rows in slices, each with what :meth:`parts` finds; larger slices share one search for new stretches."""
        for searched in text_slices(batches, size=SEARCHED_BYTES):
            parts, lengths, good = self.parts(searched["text"])
            row, part = 0, 0
            for batch in text_slices(iter([searched]), size=LINKED_BYTES):
                rows = slice(row, row + len(batch))
                own = int(lengths[rows].sum())
                yield batch, parts[part:part + own], lengths[rows], good[rows]
                row, part = row + len(batch), part + own

    def pairs(self, parts: np.ndarray, lengths: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pairs of ids that each text links, how often, and how many pairs a text has."""
        doc = np.repeat(np.arange(len(lengths)), lengths)
        once, repeats = np.unique((doc * len(self.known) + parts)[good[doc]], return_counts=True)
        part = once % len(self.known)
        count = np.diff(self.ends)[part]
        at = _ranges(self.ends[part], count)
        span = len(self.a_bytes) * len(self.b_bytes)
        keys = np.repeat(once // len(self.known), count) * span + self.links[at]
        order = np.argsort(keys)
        keys, times = keys[order], (np.repeat(repeats, count) * self.times[at])[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        return keys[first] % span, np.add.reduceat(times, first) if len(first) else times, np.bincount(keys[first] // span, minlength=len(lengths))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Consecutive numbers from each start, so many of each."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


_aligners: dict[str, Aligner] = {}


def aligner(shared: Broadcast) -> Aligner:
    """This worker's aligner, which later tasks of the same job use again."""
    name, tokenizer_json, model = shared.value
    if name not in _aligners:
        _aligners.clear()
        _aligners[name] = Aligner(tokenizer_json, model)
    return _aligners[name]


def linked_tokens(docs: DataFrame, a_path: str, b_path: str, digests: bool = False) -> DataFrame:
    """Groups and sizes of :func:`align`, with the distinct pairs of ids (``a``, ``b``) that each document links how many ``times``."""
    with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((uuid.uuid4().hex, a.read(), b.read()))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        own = aligner(shared)
        for batch, parts, lengths, good in own.slices_with_parts(batches):
            sizes = np.add.reduceat(own.sizes[parts], np.cumsum(lengths) - lengths) * good[:, None]
            groups = pc.if_else(pa.array(good), _joined(own.groups.take(pa.array(parts)), lengths, ";"), "")
            if digests:
                groups = pa.array([sha256(g.as_buffer()).hexdigest() if ok else "" for g, ok in zip(groups, good)], pa.string())
            pairs, times, count = own.pairs(parts, lengths, good)
            ends = pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32())
            lists = {name: pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for name, values in
                     (("a", pairs // len(own.b_bytes)), ("b", pairs % len(own.b_bytes)), ("times", times))}
            yield pa.record_batch({"doc_id": batch["doc_id"], "groups": groups.cast(pa.string()),
                                   **{name: pa.array(sizes[:, i]) for i, name in enumerate(SIZES)}, **lists})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(link, LINKED)


def _codes(batch: pa.RecordBatch) -> np.ndarray:
    """The pairs of a batch's documents as single numbers."""
    return batch["a"].flatten().to_numpy().astype(np.int64) << 32 | batch["b"].flatten().to_numpy()


def pair_counts(linked: DataFrame) -> DataFrame:
    """``pair`` (both ids, 32 bits each) and the number of documents that link it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, docs = np.unique(_codes(batch), return_counts=True)
            yield pa.record_batch({"pair": pa.array(pairs), "docs": pa.array(docs)})

    return linked.select("a", "b").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))


def _add_counts(linked: DataFrame, pairs: np.ndarray, docs: np.ndarray, best: np.ndarray) -> DataFrame:
    """``linked`` with the counts of these pairs (ascending) added to ``n_best`` and ``count_sum``."""
    shared = linked.sparkSession.sparkContext.broadcast((pairs, docs, best))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs, best = shared.value
        for batch in batches:
            own, times = _codes(batch), batch["times"].flatten().to_numpy().astype(np.int64)
            at = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
            counts = np.where(pairs[at] == own, docs[at], 0) if len(pairs) else np.zeros(len(own), np.int64)
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(batch["a"]).to_numpy())])
            changed = {"count_sum": counts * times, "n_best": times * ((counts > 0) & (counts == best[own >> 32]))}
            sums = {name: np.diff(np.concatenate([[0], np.cumsum(values)])[ends]) for name, values in changed.items()}
            yield pa.record_batch({name: pc.add(batch[name], pa.array(sums[name])) if name in sums else batch[name]
                                   for name in batch.schema.names})

    return linked.mapInArrow(add, linked.schema)


def align(docs: DataFrame, a_path: str, b_path: str, digests: bool = False, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """One row per document: ``doc_id``, ``groups``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` and ``count_sum``.

    ``a_path`` names a byte-level tokenizer file, ``b_path`` a sentencepiece
    model.  The first side encodes a space and the text, as the second side adds
    a space itself.  ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids of both
    sides, group by group; with ``digests`` it is the SHA-256 of that.
    ``n_links`` counts the linked pairs of tokens, ``count_sum`` adds up how many
    documents link each of their pairs of ids, and ``n_best`` counts those whose
    number is the highest for the id of the first side.

    Null and empty texts, and texts that one side's tokens don't spell exactly,
    have an empty ``groups`` and zeros, and count nowhere.  Other columns are
    ignored; doc_ids may be null or repeat.

    The counts of ``pairs_at_once`` pairs are sent to the workers at a time; if
    there are more, the links are read once for each such part.
    """
    linked = materialised(linked_tokens(docs, a_path, b_path, digests), "token-links")
    pairs = materialised(pair_counts(linked), "token-pairs")
    tops = pairs.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("docs").alias("docs")).toPandas()  # a row per id at most
    best = np.zeros(int(tops["a"].max()) + 1 if len(tops) else 1, np.int64)
    best[tops["a"]] = tops["docs"]
    passes = max(1, -(-pairs.count() // pairs_at_once))
    out = linked.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k in range(passes):
        chosen = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == k).toPandas().sort_values("pair")
        counted = _add_counts(out, chosen["pair"].to_numpy(), chosen["docs"].to_numpy(), best)
        out = counted if k == passes - 1 else materialised(counted, "token-links")
    return out.drop("a", "b", "times")


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary correspond in each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return align(docs, vocabulary_path(BYTE_VOCABULARY), vocabulary_path(PIECE_VOCABULARY), digests=True).withColumnRenamed("groups", "groups_sha256")
