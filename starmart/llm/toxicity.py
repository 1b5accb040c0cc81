"""Toxicity scores from a weighted grammar of insults, threats and whom they concern.

Words get classes: insult, threat, target (whom it may concern), negation, report
(someone else's words).  Small transducers read the classes of a clause one after
the other and pass on what they make of it: reported speech marks what follows,
a negation what lies within its reach, and a target what is aimed at it.
Composed, they are one machine, whose outputs carry weights.  An insult that is
denied or reported weighs little, one that is aimed at somebody much.

Few insults are listed here; the rest are learned from labelled texts, with all
their endings.  A beginning of words is an insult if toxic texts hold it far more
often than chance allows.  A word between the same two neighbours counts once,
so many copies of one toxic text don't turn its other words into insults.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.store import materialised
from starmart.llm.tokens import text_slices

#: Labelled documents of each kind, toxic and clean, that are learned from; drawn evenly by a hash of doc_id.
LABELLED_SAMPLE = 5_000
#: Least letters of a learned beginning of words.
STEM_LETTERS = 3
#: Chance of taking any harmless beginning for an insult, over all of them.
CHANCE = 0.05
#: Share of the texts with an insult that are toxic, at least.
PURITY = 0.8
#: Slope and intercept of the score's log odds over the logarithm of a text's weight, before labels move them.
PRIOR = (2.0, -2.0)
KNOWN_WORDS = 1_000_000
#: Words after a negation that it reaches.
REACH = 3

INSULT, THREAT, TARGET, NEGATION, REPORT, WORD, END = "insult", "threat", "target", "negation", "report", "word", "end"
#: Words by class in English, German, French and Spanish, without apostrophes.
LEXICON = {
    INSULT: """asshole bastard bitch dumbass fool idiot idiots imbecile jerk loser losers moron morons scum stupid worthless
        arschloch dummkopf trottel vollidiot connard imbécile salaud abruti estúpido imbécil gilipollas""",
    THREAT: """kill murder hurt strangle stab shoot töten umbringen erschießen tuer assassiner frapper matar asesinar golpear""",
    TARGET: """you your youre u he him she her they them du dich dir ihr euch er ihn sie tu toi te vous il elle ils
        tú ti usted ustedes él ella ellos""",
    NEGATION: """not no never dont doesnt didnt isnt arent wasnt wont nicht kein keine nie ne pas jamais nunca jamás""",
    REPORT: """said says wrote writes claimed claims called reported quoted sagte schrieb behauptete dit écrit affirme dijo escribió""",
}
#: The weight of a listed word, and how a clause's marks change an insult's or threat's weight.
LISTED = 2.0
MARKS = {"aimed": 1.5, "denied": 0.2, "reported": 0.3}

Step = Callable[[int, str], tuple[int, str]]


def is_offence(symbol: str) -> bool:
    return symbol.endswith((INSULT, THREAT))


def reported_speech(state: int, symbol: str) -> tuple[int, str]:
    """After a reporting verb, offences up to the end of the clause are someone else's."""
    if symbol == END:
        return 0, END
    if symbol == REPORT:
        return 1, WORD
    return state, f"reported {symbol}" if state and is_offence(symbol) else symbol


def negation(left: int, symbol: str) -> tuple[int, str]:
    """A negation denies the offences within its reach; ``left`` words of it are left."""
    if symbol == END:
        return 0, END
    if symbol == NEGATION:
        return REACH, WORD
    return max(left - 1, 0), f"denied {symbol}" if left and is_offence(symbol) else symbol


def aim(seen: int, symbol: str) -> tuple[int, str]:
    """Offences in a clause that named a target before are aimed at it."""
    if symbol == END:
        return 0, END
    if symbol == TARGET:
        return 1, WORD
    return seen, f"aimed {symbol}" if seen and is_offence(symbol) else symbol


def composed(*steps: Step) -> dict[tuple[int, str], tuple[int, float]]:
    """One table for transducers that read each other's output: (state, word class) to the next state and a weight."""
    numbers, table, todo = {(0,) * len(steps): 0}, {}, [(0,) * len(steps)]
    while todo:
        states = todo.pop()
        for symbol in (INSULT, THREAT, TARGET, NEGATION, REPORT, WORD, END):
            out, then = symbol, []
            for step, state in zip(steps, states):
                state, out = step(state, out)
                then.append(state)
            if tuple(then) not in numbers:
                numbers[tuple(then)] = len(numbers)
                todo.append(tuple(then))
            weight = reduce(lambda w, mark: w * MARKS.get(mark, 1.0), out.split(), 1.0) if is_offence(out) else 0.0
            table[numbers[states], symbol] = numbers[tuple(then)], weight
    return table


#: Someone who reports or denies an insult does so before it is aimed.
GRAMMAR = composed(reported_speech, negation, aim)
CLASSES = (WORD, END, INSULT, THREAT, TARGET, NEGATION, REPORT)


class Grammar:
    """Weighs texts; ``stems`` are learned beginnings of insults with their weights."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.listed = {w: (CLASSES.index(kind), LISTED) for kind, words in LEXICON.items() for w in words.split()}
        self.longest = max(map(len, stems), default=0)
        self.moves = [[GRAMMAR[s, c] for c in CLASSES] for s in range(1 + max(s for s, _ in GRAMMAR))]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, tuple[int, float]] = {".": (CLASSES.index(END), 0.0)}

    def word(self, word: str) -> tuple[int, float]:
        """A word's class and weight; learned insults come before listed words."""
        for size in range(min(len(word), self.longest), STEM_LETTERS - 1, -1):
            if (weight := self.stems.get(word[:size])) is not None:
                return CLASSES.index(INSULT), weight
        return self.listed.get(word, (0, 0.0))

    def clauses(self, classes: np.ndarray, weights: np.ndarray) -> float:
        """The weight of some clauses, added up over their offences."""
        state, total, moves = 0, 0.0, self.moves
        for kind, weight in zip(classes.tolist(), weights.tolist()):
            state, change = moves[state][kind]
            total += change * weight
        return total

    def weigh(self, texts: pa.Array) -> np.ndarray:
        """The weight of each text; 0 without offences."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        words, owner = split_words(texts)
        names = words.dictionary.to_pylist()
        for w in names:
            if w not in self.known:
                self.known[w] = self.word(w)
        found = np.array([self.known[w] for w in names], float).reshape(-1, 2)[words.indices.to_numpy()]
        kinds = found[:, 0].astype(np.int64)
        # Only clauses with an offence are read.
        clause = np.cumsum((kinds == CLASSES.index(END)) | (np.diff(owner, prepend=-1) > 0))
        offence = (kinds == CLASSES.index(INSULT)) | (kinds == CLASSES.index(THREAT))
        told = np.flatnonzero((np.bincount(clause, offence) > 0)[clause]) if len(clause) else np.zeros(0, np.int64)
        totals = np.zeros(len(texts))
        starts = np.flatnonzero(np.diff(clause[told], prepend=-1))
        for a, b in zip(starts, [*starts[1:], len(told)]):
            totals[owner[told[a]]] += self.clauses(kinds[told[a:b]], found[told[a:b], 1])
        return totals


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lower-case words and ``.`` for ends of clauses, and the text each belongs to."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    texts = pc.replace_substring_regex(texts, r"[.!?;:\n]+", " . ")
    texts = pc.replace_substring_regex(pc.replace_substring_regex(texts, "['’]", ""), r"[^\pL.]+", " ")
    split = pc.split_pattern(pc.utf8_trim(texts, " "), " ")
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    return split.flatten().dictionary_encode(), owner


def chance(toxic: np.ndarray, clean: np.ndarray, rate: float) -> np.ndarray:
    """Upper bound of the log probability that so many of the texts are toxic by chance."""
    total = toxic + clean
    share = toxic / total
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = share * np.log(share / rate) + np.where(share < 1, (1 - share) * np.log((1 - share) / (1 - rate)), 0)
    return np.where(share > rate, -total * gain, 0.0)


def _with_neighbours(word: Column, at: Column) -> Column:
    return F.struct(word.alias("word"), F.xxhash64(F.get("words", at - 1), word, F.get("words", at + 1)).alias("between"))


def _beginnings(word: Column) -> Column:
    return F.transform(F.sequence(F.lit(STEM_LETTERS), F.length(word)), lambda size: F.substring(word, 1, size))


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Beginnings of insults and their weights, from documents with ``doc_id``, ``text`` and ``toxic`` (0 or 1)."""
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return {}
    rate = sizes[1] / (sizes[0] + sizes[1])
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: w != "")
    once = (sample.select("doc_id", "toxic", words.alias("words"))
            .select("doc_id", "toxic", F.explode(F.transform("words", _with_neighbours)).alias("w"))
            .groupBy("w").agg(F.min(F.struct("toxic", "doc_id")).alias("first")))  # a clean text's, if any has it
    stems = (once.where(F.length("w.word") >= STEM_LETTERS)
             .groupBy("first").agg(F.collect_set("w.word").alias("words"))
             .select("first.toxic", F.explode(F.array_distinct(F.flatten(F.transform("words", _beginnings)))).alias("stem"))
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
             .where("toxic > 1"))
    stems = materialised(stems, "insult-stems")
    least = math.log(CHANCE / max(stems.count(), 1))
    likely = stems.where((F.col("toxic") > PURITY * (F.col("toxic") + F.col("clean")))
                         & (F.col("toxic") * -math.log(rate) > -least)).toPandas()
    likely["chance"] = chance(likely["toxic"].to_numpy(float), likely["clean"].to_numpy(float), rate)
    likely["size"] = likely["stem"].str.len()
    chosen: dict[str, float] = {}
    taken: set[str] = set()  # all beginnings of chosen stems
    for r in likely[likely["chance"] < least].sort_values(["chance", "size", "stem"], ascending=[True, False, True]).itertuples():
        if r.stem in taken or any(r.stem[:n] in chosen for n in range(STEM_LETTERS, len(r.stem))):
            continue
        chosen[r.stem] = math.log((r.toxic + 0.5) / (r.clean + 0.5)) - math.log(sizes[1] / sizes[0])
        taken.update(r.stem[:n] for n in range(STEM_LETTERS, len(r.stem) + 1))
    return chosen


def calibrated(weights: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression that starts from PRIOR with unit variance."""
    x, prior = np.stack([np.log1p(weights), np.ones(len(weights))], axis=1), np.array(PRIOR)
    fit = prior.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ fit))
        gradient = x.T @ (toxic - p) - (fit - prior)
        fit = fit + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), gradient)
    return float(fit[0]), float(fit[1])


def weigh_texts(docs: DataFrame, stems: dict[str, float], kept: str = "doc_id long") -> DataFrame:
    """``weight`` of each text beside the one column ``kept`` names."""
    shared, name = docs.sparkSession.sparkContext.broadcast(stems), kept.split()[0]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(shared.value)
        for batch in text_slices(batches):
            yield pa.record_batch({name: batch[name], "weight": pa.array(grammar.weigh(batch["text"]))})

    return docs.select(F.expr(f"CAST({name} AS {kept.split()[1]})").alias(name), "text").mapInArrow(weigh, f"{kept}, weight double")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``weight`` and ``score`` (0 to 1, the chance that a document is toxic) for every document.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``
    (1 or 0); other columns are ignored, and so are labels without a document or
    with another value.  At most LABELLED_SAMPLE documents of each kind are
    learned from.  Without labels of both kinds only the listed words count.
    Null and empty texts have weight 0, like all texts without an offence.
    doc_ids of ``docs`` may be null or repeat.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    drawn = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_SAMPLE) for kind in (0, 1)]
    chosen = materialised(drawn[0].unionByName(drawn[1]), "toxicity-labels")
    sample = materialised(docs.select("doc_id", "text").join(chosen, "doc_id"), "toxicity-sample")
    stems = learn_stems(sample)
    found = weigh_texts(sample, stems, "toxic int").toPandas()
    slope, intercept = PRIOR
    if found["toxic"].nunique() == 2:
        slope, intercept = calibrated(found["weight"].to_numpy(), found["toxic"].to_numpy())
        # The sample may hold more toxic documents than the labels do.
        share, drawn_share = known.agg(F.avg("toxic")).first()[0], found["toxic"].mean()
        intercept += math.log(share / (1 - share)) - math.log(drawn_share / (1 - drawn_share))
    odds = F.lit(slope) * F.log1p("weight") + intercept
    return weigh_texts(docs, stems).withColumn("score", 1 / (1 + F.exp(-odds)))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic every document is; a fifth of the documents is never learned from."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
