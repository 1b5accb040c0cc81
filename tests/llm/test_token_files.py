import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from starmart.llm.store import shared_folder
from starmart.llm.token_files import read_document, read_token_files, write_token_files
from starmart.llm.tokens import BYTE_VOCABULARY, vocabulary_path


def test_round_trip_and_single_documents(spark):
    rng = random.Random(8)
    # Texts made up for the test, with null, empty, long ones, control strings and no-break spaces.
    texts = [None, "", "a  b", "<|endoftext|>", "é" * 70_000, "x\x00y", "x \u00a0 \u00a0 y", "x\n" + " \u00a0" * 9 + " y"] + \
        [" ".join(rng.choice(["the", "cat", "sat", "École", "9"]) for _ in range(rng.randrange(60))) for _ in range(300)]
    ids = rng.sample(range(-1000, 1000), len(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id long, text string, start int")
    path, folder = vocabulary_path(BYTE_VOCABULARY), shared_folder(spark, "test-ids")
    files = write_token_files(docs.repartition(3), folder, path)
    got = {r.doc_id: r for r in read_token_files(files, folder).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    tokenizer.encode_special_tokens = True
    listed = sorted(files.collect(), key=lambda r: r.first_id)
    for i, t in sorted(zip(ids, texts), key=lambda x: x[0]):
        want = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)
        if i % 50 == 0:
            name = [f.name for f in listed if f.first_id <= i][-1]
            assert read_document(folder, name, i).tolist() == want.tolist()


def test_empty_table(spark):
    folder = shared_folder(spark, "test-ids")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(docs, folder, vocabulary_path(BYTE_VOCABULARY)), folder).collect() == []
