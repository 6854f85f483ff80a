"""The columns of the corpus jobs against plain versions of what they state."""

import hashlib
import re
import zlib

import numpy as np
import pytest

from shopwise.llm import jobs, packing, phrases, pieces, simhash

# Made-up contacts, numbers and addresses: right ones, near misses and overlapping ones.
PERSONAL = [
    "Mail a.b+c@x-y.example.org, or bad@host; IPs 10.0.0.255, 10.0.0.256, 1.2.3.4.5 and 1.2.3",
    "Cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111 0; call +1 (269) 555-3296 or +12 34",
    "ü@b.de é jo@ex.example.com +49 30 901820 1234567 8.8.8.8:53", "", None, "no data here"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with made-up documents in two languages, some of them labelled."""
    base = str(tmp_path_factory.mktemp("jobs"))
    words = {"en": "the quick brown fox jumps over a lazy dog", "de": "der schnelle braune Fuchs springt über den Hund"}
    texts = [(f"{words[lang]} {i} " * (1 + i % 5), lang) for i in range(40) for lang in ("en", "de")]
    texts += [(text, None) for text in PERSONAL] + [("123 …", "en")]
    rows = [(i, text, lang, "made up", 1) for i, (text, lang) in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(lang == "en"), 0) for i, _, lang, *_ in rows[:80]],
                          "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base, {i: text for i, text, *_ in rows}


def by_id(df):
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal_spans(text):
    digits = lambda found: re.sub("[^0-9]", "", found)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(p) <= 255 for p in found.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: 16 <= len(digits(found)) <= 19 and luhn(digits(found))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 8 <= len(digits(found)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, good) in kinds.items() for m in re.finditer(pattern, text) if good(m[0])]


def test_personal_data(spark, folder):
    base, texts = folder
    got = by_id(jobs.personal_data(spark, base))
    assert got.keys() == texts.keys()
    for i, row in got.items():
        spans = personal_spans(texts[i] or "")
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
        listed = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == sha(",".join(listed))
        assert set(listed) <= set(row["spans"].split(","))
    assert sum(r["n_card"] for r in got.values()) >= 2 and sum(r["n_ip"] for r in got.values()) >= 2


def test_packed_sequences(spark, folder):
    from tokenizers import Tokenizer

    base, texts = folder
    tokenizer = Tokenizer.from_str(packing.read_tokenizer())
    whole = {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for i, text in texts.items()}
    places, seen = {}, {i: 0 for i in texts}
    for r in sorted(jobs.packed_sequences(spark, base).collect(), key=lambda r: (r["doc_id"], r["start"])):
        ids = np.array(whole[r["doc_id"]][r["start"]:r["start"] + r["length"]], "<u4")
        assert r["start"] == seen[r["doc_id"]] and r["doc_tokens"] == len(whole[r["doc_id"]])
        assert r["ids_crc32"] == zlib.crc32(ids.tobytes())
        seen[r["doc_id"]] += r["length"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert seen == {i: len(ids) for i, ids in whole.items()}
    for pieces_ in places.values():
        ends = np.cumsum([size for _, size in sorted(pieces_)])
        assert [at for at, _ in sorted(pieces_)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_text_fingerprints(spark, folder):
    base, texts = folder
    got, order = by_id(jobs.text_fingerprints(spark, base)), sorted(texts)
    for i, after in zip(order, order[1:] + order[:1]):
        text, other, row = texts[i] or "", texts[after] or "", got[i]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + other[:cut]
        own, changed, following = (phrases.fingerprints([t])[0] for t in (text, edited, other))
        assert (row["n_chars"], row["edited_sha256"], row["fingerprint"], row["edited_fingerprint"]) == (
            len(text), sha(edited), own, changed)
        assert (row["near_edited"], row["near_next"]) == (phrases.likeness(own, changed), phrases.likeness(own, following))


def test_piece_ids(spark, folder):
    import sentencepiece

    base, texts = folder
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())
    for i, row in by_id(jobs.piece_ids(spark, base)).items():
        ids = library.encode(texts[i] or "")
        assert tuple(row)[1:] == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))


def test_near_duplicates(spark, folder):
    base, texts = folder
    prints = {i: simhash.fingerprint(text) for i, text in texts.items()}
    group = {i: i for i in texts}
    while True:
        new = {i: min(group[j] for j, q in prints.items() if (p ^ q).bit_count() <= 3) for i, p in prints.items()}
        if new == group:
            break
        group = new
    got = by_id(jobs.near_duplicates(spark, base))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {
        i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_language_and_quality(spark, folder):
    base, texts = folder
    language, quality = by_id(jobs.document_language(spark, base)), by_id(jobs.document_quality(spark, base))
    assert language.keys() == quality.keys() == texts.keys()
    for i, text in texts.items():
        fold = zlib.crc32(str(i).encode())
        assert language[i]["held_out"] == (fold % 5 == 0) and quality[i]["held_out"] == (fold % 4 == 2)
        assert 0 <= language[i]["score"] <= 1 and 0 <= quality[i]["score"] <= 1
        assert quality[i]["predicted"] == int(quality[i]["score"] >= 0.7)
        lettered = any(map(str.isalpha, text or ""))
        assert (language[i]["lang_pred"] == "und") != lettered
        if i < 80:
            assert language[i]["lang_pred"] == ("en", "de")[i % 2]
