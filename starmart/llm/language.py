"""Language identification by unigram pieces, summed over all segmentations.

A public vocabulary gives the pieces that words can be built from.  Each
language has a probability for every piece, learned by expectation maximisation.
A word's probability in a language is the sum over all ways to cut it into
pieces, which a forward pass computes in one sweep; a text's is the product over
its words.  Each distinct word is scored once per worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tokens import text_slices, vocabulary_path

PIECES = "piece_bpe_32k.model"
#: Labelled documents of each language that are learned from, drawn evenly by a hash of doc_id.
DOCUMENTS_PER_LANGUAGE = 400
ROUNDS = 3
#: Longer words are scored in stretches of so many letters, which keeps products above zero.
STRETCH = 32
LONGEST_PIECE = 12
#: A letter outside the vocabulary, and the least probability of any piece.
UNKNOWN = 1e-7
KNOWN_WORDS = 1_000_000
UNDETERMINED = "und"


def vocabulary(path: str) -> dict[str, int]:
    """Pieces of letters in a sentencepiece model, numbered; number 0 stands for unknown letters."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = dict.fromkeys(model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    kept = [p for p in pieces if len(p) <= LONGEST_PIECE and p.replace("▁", "").isalpha() or p == "▁"]
    return {p: i for i, p in enumerate(kept, 1)}


def cuts(word: str, pieces: dict[str, int]) -> list[tuple[int, int, int]]:
    """All pieces in a word as (start, end, number), in order of their start."""
    out = []
    for i in range(len(word)):
        out.append((i, i + 1, pieces.get(word[i], 0)))
        for j in range(i + 2, min(len(word), i + LONGEST_PIECE) + 1):
            if (n := pieces.get(word[i:j])) is not None:
                out.append((i, j, n))
    return out


def forward(found: list[tuple[int, int, int]], size: int, p: list[float]) -> list[float]:
    """Probability of each beginning of a word, summed over its segmentations."""
    total = [1.0] + [0.0] * size
    for i, j, n in found:
        total[j] += total[i] * p[n]
    return total


def stretches(word: str) -> list[str]:
    marked = "▁" + word
    return [marked[i:i + STRETCH] for i in range(0, len(marked), STRETCH)]


def learn_pieces(words: dict[str, int], pieces: dict[str, int]) -> list[float]:
    """Piece probabilities of one language from its words and their counts."""
    found = [(cuts(s, pieces), len(s), count) for word, count in words.items() for s in stretches(word)]
    p = [1.0 / (len(pieces) + 1)] * (len(pieces) + 1)
    for _ in range(ROUNDS):
        expected = np.zeros(len(p))
        for own, size, count in found:
            before, after = forward(own, size, p), [0.0] * size + [1.0]
            for i, j, n in reversed(own):
                after[i] += after[j] * p[n]
            for i, j, n in own:
                expected[n] += count * before[i] * p[n] * after[j] / before[size]
        p = np.maximum(expected / max(expected.sum(), 1e-300), UNKNOWN)
        p[0] = UNKNOWN  # the same in all languages
        p = p.tolist()
    return p


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), "")


class Scorer:
    """Log probabilities of texts in each language."""

    def __init__(self, pieces: dict[str, int], models: list[list[float]], priors: list[float]):
        self.pieces, self.models, self.priors = pieces, models, np.log(priors)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.models)))

    def _score(self, word: str) -> list[float]:
        parts = [(cuts(s, self.pieces), len(s)) for s in stretches(word)]
        return [float(np.log([forward(own, size, p)[size] for own, size in parts]).sum()) if len(parts) > 1
                else forward(parts[0][0], parts[0][1], p)[parts[0][1]] for p in self.models]

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The best language of each text (-1: no letter) and its probability among all."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), r"[^\pL]+", " ")
        split = pc.split_pattern(pc.utf8_trim(plain, " "), " ")
        owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if new := [w for w in words if w not in self.known]:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            rows = np.array([self._score(w) for w in new])
            short = np.array([len(w) < STRETCH for w in new])
            rows[short] = np.log(rows[short])
            rows[[not w for w in new]] = 0
            self.scores = np.concatenate([self.scores, rows])
        each = self.scores[np.array([self.known[w] for w in words], np.int64)[coded.indices.to_numpy()]]
        sums = np.stack([np.bincount(owner, each[:, k], minlength=len(texts)) for k in range(len(self.models))], axis=1)
        sums += self.priors
        best = sums.argmax(axis=1)
        share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        blank = pc.equal(pc.utf8_trim(plain, " "), "").to_numpy(zero_copy_only=False)
        return np.where(blank, -1, best), np.where(blank, 0.0, share)


def identify(docs: DataFrame, labelled: DataFrame, pieces_path: str) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every document.

    ``docs`` has ``doc_id`` and ``text``; ``labelled`` has ``doc_id``, ``text``
    and ``lang`` and may be any documents with known languages.  Texts that are
    null or have no letter, and all texts if nothing is labelled, get "und" with
    score 0.  The languages themselves are few and learned on the driver from
    at most about DOCUMENTS_PER_LANGUAGE documents each.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    chosen = reduce(lambda a, b: a | b, (
        (F.col("lang") == lang) & (draw < DOCUMENTS_PER_LANGUAGE / n) for lang, n in counts.items()), F.lit(False))
    rows = labelled.where(chosen).select("lang", F.explode(words_of(F.col("text"))).alias("word")).groupBy("lang", "word").count()
    words: dict[str, dict[str, int]] = {}
    for lang, word, n in rows.collect():
        words.setdefault(lang, {})[word] = n
    languages = sorted(words)
    pieces = vocabulary(pieces_path)
    models = [learn_pieces(words[lang], pieces) for lang in languages]
    priors = [counts[lang] / sum(counts[x] for x in languages) for lang in languages]
    shared = docs.sparkSession.sparkContext.broadcast((pieces, models, priors))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*shared.value) if languages else None
        names = np.array([*languages, UNDETERMINED], object)
        for batch in text_slices(batches):
            best, share = scorer.texts(batch["text"]) if scorer else (np.full(len(batch), -1), np.zeros(len(batch)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(names[best], pa.string()), "score": pa.array(share)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        work, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is never learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(docs, docs.where(~held_out).select("doc_id", "text", "lang"), vocabulary_path(PIECES))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
