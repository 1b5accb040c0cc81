import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.packing import pack, packed_pieces, plan_packing
from starmart.llm.tokens import WORD_VOCABULARY, vocabulary_path


def plain_sequences(lengths, capacity):
    """Best-fit decreasing, one piece at a time."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [(room, i) for i, room in enumerate(rooms) if room >= n]
        if fits:
            rooms[min(fits)[1]] -= n
        else:
            rooms.append(capacity - n)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(6))
def test_plan_leaves_the_same_rooms_as_one_by_one(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([rng.randint(1, 100), rng.randint(1, 20), 100, 34]) for _ in range(700)]
    steps, n = plan_packing(Counter(lengths), 100)
    used = [0] * n
    ends = [s.start for s in steps[1:]] + [len(lengths)]
    for s, end in zip(steps, ends):
        for i in range(end - s.start):
            seq = s.sequence + i // s.each
            assert used[seq] == s.offset + i % s.each * s.length  # gapless
            used[seq] += s.length
    assert sorted(100 - u for u in used) == plain_sequences(lengths, 100)


def check_sequences(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_packed_documents(spark):
    # Texts made up for the test: null, empty, long, repeated, double spaces and control characters.
    texts = [None, "", "Hello  world", "a\x00b", "word " * 700, "É\n\nà, b. c", *["same text"] * 40, "x" * 5000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    path = vocabulary_path(WORD_VOCABULARY)
    rows = packed_pieces(docs, path, 256).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in own for x in r.ids] == ids
        assert [r.start for r in own] == list(range(0, len(ids), 256))
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) for r in own)
    assert check_sequences(rows, 256) == len(plain_sequences([r.length for r in rows], 256))


def test_empty_table_and_wrong_lengths(spark):
    schema = "doc_id long, piece int, length long"
    assert pack(spark.createDataFrame([], schema)).collect() == []
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 0, 2049)], schema))
