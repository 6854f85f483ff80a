"""Spelling variants against a brute-force version."""

import random
import re
import zlib
from collections import Counter

from shopwise.llm import jobs, spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def groups(counts, dominance=2):
    """``variant_groups`` by comparing every two words."""
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best is not None and counts[best] >= dominance * n else None
        out[word] = [form, word, n, len(near), counts.get(form)]
    for word, row in out.items():
        while out[row[1]][0] is not None:
            row[1] = out[row[1]][0]
    return sorted((word, *row) for word, row in out.items())


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(400)}
    counts = {word: rng.choice([1, 1, 2, 3, 4, 9, 20, 100]) for word in words}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(map(tuple, spelling.variant_groups(rows).collect())) == groups(counts)
    assert spelling.variant_groups(rows.limit(0)).count() == 0


def test_words_of_documents(spark, corpus):
    counts = Counter()
    for doc_id, text in spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").collect():
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            digest = zlib.crc32(f"{doc_id}:{word}".encode())
            if digest % 97 == 0:
                word = word[:digest % len(word)] + word[digest % len(word) + 1:]
            counts[word] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    got = jobs.spelling_variants(spark, corpus)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == groups(counts)
    assert {"colour", "color"} <= set(counts)
