"""Byte-level BPE against the tiktoken library."""

import hashlib
import random

import pytest
import tiktoken

from shopwise.llm import byte_pairs, jobs


@pytest.fixture(scope="module")
def codec():
    return byte_pairs.BytePairCodec(byte_pairs.read_ranks())


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_ids_equal_the_library(codec, library):
    rng = random.Random(7)
    texts = ["", " ", "<|endoftext|>", "a" * 3001, "ab" * 2000, "=" * 999, "é" * 777, "\n\n \t x", "漢字😀\x00"]
    for letters in ("ab", "aeinth", "abcdefghijklmnopqrstuvwxyz", "0123", "=-_*#", "aàé漢😀б", " \n\ta'st"):
        texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 200))) for _ in range(150)]
    for text in texts:
        ids = codec.encode(text)
        assert ids == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_unfit_vocabularies_are_refused():
    single = {bytes([b]): b for b in range(256)}
    with pytest.raises(ValueError, match="single bytes"):
        byte_pairs.BytePairCodec({b"a": 0})
    with pytest.raises(ValueError, match="encode to themselves"):
        byte_pairs.BytePairCodec(single | {b"abc": 256})


def test_documents(spark, corpus, library):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    want = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = library.encode_ordinary(text or "")
        digests = (" ".join(map(str, ids)).encode(), (text or "").encode())
        want.append((doc_id, len(ids), *(hashlib.sha256(d).hexdigest() for d in digests)))
    got = jobs.byte_pair_ids(spark, corpus)
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert byte_pairs.encode_documents(docs.limit(0), byte_pairs.read_ranks()).count() == 0
