"""Corpus operators on small made-up rows, against plain versions, libraries and held-out rows."""

import random

import numpy as np
import pytest

from shopwise.llm import (
    components, language, lines, packing, page_text, personal, phrases, pieces, quality, simhash, vectors,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint int, spans int, doc int"
LONG = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: nulls, empty and blank texts, repeated rows, extra columns with clashing names."""
    texts = [(1, LONG), (1, LONG), (2, None), (3, ""), (4, " \n "), (None, "no id"), (None, None),
             (5, LONG + "\nand more"), (6, "x" * 50_000), (7, "Büro № 5 漢字 😀")]
    return spark.createDataFrame([(i, t, None, None, None, 1, 2, 3) for i, t in texts], DOCS)


def table(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(80)) for _ in range(30)]
    texts = [" ".join(w if rng.random() > 0.01 else "new" for w in rng.choice(base).split()) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        new = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
        changed, group = new != group, new
    want = sorted((i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group)))
    assert sorted(map(tuple, simhash.near_duplicate_groups(docs).collect())) == want
    kept = simhash.keep_one(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))
    few = spark.createDataFrame([(p - (p >> 63 << 64),) for p in set(prints)], "bits long")
    whole, dealt = (components.connected_components(simhash.linked_fingerprints(few, 3, block)) for block in (9999, 8))
    assert whole.groupBy("root").count().count() == dealt.groupBy("root").count().count()


def test_unlike_texts_with_one_id_both_stay(spark):
    other, third = (" ".join(f"{name}{i}" for i in range(60)) for name in ("other", "third"))
    # Made-up rows of merged sources: ids 1, 2 and null name two texts each, and one of id 2 is a copy of id 1's.
    texts = [(1, LONG), (1, other), (2, LONG), (2, third), (2, third), (None, "a b c d"), (None, "e f g h"), (None, other)]
    kept = simhash.keep_one(spark.createDataFrame(texts, "doc_id int, text string"))
    assert table(kept, "doc_id", "text") == sorted(
        [(1, LONG), (1, other), (2, third), (None, "a b c d"), (None, "e f g h")], key=str)


def test_fingerprint_follows_spark_hashes(spark):
    text = "The QUICK brown É fox"
    rows = spark.sql("SELECT xxhash64(s) AS h FROM VALUES ('the quick brown'), ('quick brown É'), "
                     "('brown É fox') AS t(s)").collect()
    bits = sum(1 << b for b in range(64) if sum(r["h"] >> b & 1 for r in rows) >= 2)
    assert simhash.fingerprint(text) == bits
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_piece_ids_equal_the_library():
    import sentencepiece

    model = pieces.read_model()
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceCodec(model)
    rng = random.Random(5)
    texts = ["", " ", "a", "  a  b\n\tc", "aaaaaaaaaaaaa", "ababababab", "▁x", "<s>", "漢字😀\x00"]
    texts += ["".join(rng.choice("aeinth ▁-=.\n012漢") for _ in range(rng.randint(1, 50))) for _ in range(500)]
    for text in texts:
        chunks = pieces.split_chunks(text)
        ids = np.frombuffer(b"".join(codec.encode_chunks(chunks) if chunks else []), np.int32).tolist()
        assert ids == library.encode(text)
        assert codec.decode(ids) == library.decode(ids)


def test_packing_is_a_round_trip(spark, odd):
    from tokenizers import Tokenizer

    tokenizer = packing.read_tokenizer()
    library = Tokenizer.from_str(tokenizer)
    got = packing.pack_documents(odd, tokenizer, length=64).collect()
    assert sum(len(r["ids"]) // 4 for r in got) == sum(
        len(library.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in odd.collect())
    by_doc = b"".join(r["ids"] for r in sorted((r for r in got if r["doc_id"] == 7), key=lambda r: r["start"]))
    assert np.frombuffer(by_doc, "<u4").tolist() == library.encode("Büro № 5 漢字 😀", add_special_tokens=False).ids + [1]
    sequences = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + len(r["ids"]) // 4
    assert max(sequences.values()) <= 64


def test_first_fit_decreasing_fills_the_gaps():
    for sizes in ([40] * 9, [60, 50, 10, 5, 4, 3], [1], []):
        bins = packing.pack_group(sizes, 64, 4)
        assert sum(size for b in bins for _, _, size in b) == sum(sizes)
        assert sum(64 - sum(size for _, _, size in b) >= 4 for b in bins) <= 1


def test_clear_personal_data_equals_the_patterns():
    import re

    rng = random.Random(2)
    for _ in range(3000):  # made-up text of the characters that matter
        text = "".join(rng.choice("a@@..b-_+ 1234567") for _ in range(rng.randint(1, 40)))
        mails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
        phones = [m for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub(r"\D", "", m[0])) <= 15]
        spans = personal.clear_spans(text)
        assert [s[1:] for s in spans if s[0] == 0] == [m.span() for m in mails]
        assert [s[1:] for s in spans if s[0] == 3] == [m.span() for m in phones]


def test_disguised_addresses_count_in_any_case():
    # Made-up addresses.
    for text in ("jane [at] example [dot] com", "jane [AT] example [DOT] com", "Jane (At) example.com"):
        assert [found[:4] for found in personal.candidates(text)] == [(0, 0, len(text), False)]


def test_candidates_join_the_clear_cases(spark):
    # Made-up contacts; in half of them the card number follows the phone number directly.
    phone, card = "+1 (269) 555-3296", "4111111111111111"
    texts = [f"call {phone} or pay {card}" if i % 2 else f"call {phone} {card}" for i in range(40)] + [None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    clean = {r["text"] for r in personal.redact(docs, personal.learn(personal.scan(docs))).collect()}
    assert clean == {"call [phone] or pay [card]", "call [phone] [card]", None, ""}


def test_surroundings_decide_where_votes_are_equal(spark):
    # Made-up numbers: "joindre" stands before phone numbers, "lot" before numbers that start with 0.
    texts = [f"joindre +1 269 555-{1000 + i}" for i in range(60)] + [f"lot 045 123-{1000 + i}" for i in range(60)]
    asked = ["joindre 269 555-3296", "lot 269 555-3296"]
    one, two = (personal.candidates(text)[0] for text in asked)
    assert one[4] == two[4] and not one[3] and not two[3]
    docs = spark.createDataFrame(list(enumerate(texts + asked)), "doc_id long, text string")
    scanned = personal.scan(docs)
    weights = personal.learn(scanned)
    found = {r["doc_id"]: len(r["spans"]) for r in personal.accepted_spans(scanned, weights).collect()}
    assert (found[120], found[121]) == (1, 0)
    clean = {r["doc_id"]: r["text"] for r in personal.redact(docs, weights).collect()}
    assert (clean[120], clean[121]) == ("joindre [phone]", asked[1])


def test_nothing_is_learned_from_an_empty_corpus(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    weights = personal.learn(personal.scan(none))
    one = spark.createDataFrame([(1, "call 269 555-3296 or a@b.org")], "doc_id long, text string")
    assert personal.redact(one, weights).first()["text"] == "call 269 555-3296 or [email]"


def test_repeated_lines_go_but_the_first_copy_stays(spark, odd):
    passage = "\n".join(" ".join(f"{line}{i}" for i in range(20)) for line in "abc")  # 60 words in three lines
    short = " ".join(f"s{i}" for i in range(30))
    docs = [(1, f"one\n{passage}\n{short}"), (2, f"two\n{passage}\n\nend"), (3, f"{short}\nthree"), (4, passage)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    got = dict(table(lines.without_repeated_runs(docs), "doc_id", "text"))
    assert got == {1: f"one\n{passage}\n{short}", 2: "two\nend", 3: f"{short}\nthree", 4: ""}
    same = lines.without_repeated_runs(odd)
    assert same.count() == odd.count()
    assert (5, "and more") in table(same, "doc_id", "text") and (2, None) in table(same, "doc_id", "text")


def test_lines_of_any_space_do_not_shift_the_cut(spark):
    spaces = ["", " \t", "\u00a0", "\u3000", "\u2003", "\u0085", "\x1c"]
    texts = [f"\none {i}\n{space}\ntwo {i}" for i, space in enumerate(spaces)]
    docs = [(-1, LONG), *((i, f"{text}\n{LONG}" + f"\nend {i}" * (i % 2)) for i, text in enumerate(texts))]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    got = dict(table(lines.without_repeated_runs(docs), "doc_id", "text"))
    assert got == {-1: LONG, **{i: text + f"\nend {i}" * (i % 2) for i, text in enumerate(texts)}}


def test_vectors_find_most_true_neighbours(spark):
    x = np.random.default_rng(4).normal(size=(2000, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd_rows = [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (None, rows[0][1]), (3003, rows[0][1])]
    every = spark.createDataFrame(rows + odd_rows, "vec_id long, embedding array<float>")
    got = {}
    for r in vectors.nearest(every, every.filter("vec_id % 20 = 0"), k=10).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    known = np.concatenate([x, x[:1]]).astype(float)
    scores = x[::20].astype(float) @ known.T
    scores[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :10]
    best[best == 2000] = 3003
    assert set(got) == set(range(0, 2000, 20)) and got[0][1] == 3003
    assert np.mean([len({*got[20 * i].values()} & {*b.tolist()}) / 10 for i, b in enumerate(best)]) >= 0.9


@pytest.mark.parametrize("most", [8_192, 50])
def test_vectors_next_to_many_near_copies_find_them(spark, monkeypatch, most):
    monkeypatch.setattr(vectors, "WINDOW_VECTORS", most)
    monkeypatch.setattr(vectors, "WINDOW_QUERIES", most)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 16))
    x[:500] = x[0] + rng.normal(size=(500, 16)) * 1e-9
    x[500:600] = x[0] + rng.normal(size=(100, 16)) * 0.02
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    every = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    near = vectors.nearest(every, every.filter("vec_id between 500 and 599"), k=5, curves=1, share=0.0625)
    assert near.filter("vec_id < 600").count() >= 480


def test_language_and_quality_on_held_out_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = docs.filter("doc_id % 4 = 0")
    model = language.train(docs.filter("doc_id % 4 <> 0"))
    pairs = language.identify(held, model).join(held.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in pairs]) > 0.95
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    machine = quality.train(docs, labels.filter("doc_id % 4 <> 0"))
    pairs = quality.score(held, machine).join(labels, "doc_id").collect()
    assert np.mean([(r["score"] >= 0.7) == r["quality"] for r in pairs]) > 0.9


def test_copies_count_once_in_language_training(spark):
    rows = [(f"{lang} text {chr(97 + i % 26)}{chr(97 + i // 26)}", lang) for lang in ("en", "de") for i in range(40)]
    docs = spark.createDataFrame(rows * 50, "text string, lang string")
    assert len(language.train(docs, per_language=20).landmarks) == 40


def test_pairs_are_summed_in_linear_time():
    rng = np.random.default_rng(1)
    machine = quality.FactorisationMachine(0.1, rng.normal(size=9), rng.normal(size=(9, 3)))
    ids, values = np.array([1, 4, 7]), np.array([0.5, 1.0, 2.0])
    raw = 0.1 + machine.weights[ids] @ values + sum(
        machine.vectors[ids[i]] @ machine.vectors[ids[j]] * values[i] * values[j] for i in range(3) for j in range(i))
    assert np.isclose(machine.chance(ids, values, np.array([0]))[0], 1 / (1 + np.exp(-raw)))


def test_phrases_do_not_depend_on_the_offset(spark, odd):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(5))
    text, other = (" ".join(word() for _ in range(300)) for _ in range(2))
    one, moved, far, empty = phrases.fingerprints([text, "shifted by this " + text, other, ""])
    assert phrases.likeness(one, moved) > 0.9 > 0.1 > phrases.likeness(one, far)
    assert phrases.likeness(empty, empty) == 1.0
    assert phrases.compare_with_edits(odd).count() == odd.count()


def test_main_text_of_pages():
    page = """<body><nav><a href=/>Menu</a></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>A &amp; B</h1><p>First <b>bold</b>
      text<p>Second<br>text</article><section id="comments"><p>A long comment by a reader of this page</p></section>
      <footer>&copy; someone</footer></body>"""
    assert page_text.main_text(page) == "A & B\nFirst bold text\nSecond text"
    assert page_text.main_text(None) == page_text.main_text("<script>x</script>") == ""


def test_main_text_is_found_by_its_density():
    def page(sizes, tag="p"):
        blocks = [("word " * size)[:size].strip() for size in sizes]
        return "".join(f"<{tag}>{block}</{tag}>" for block in blocks), "\n".join(blocks)

    links = "<div>" + "".join(f"<p><a href=/{i}>Link {i}</a></p>" for i in range(8)) + "</div>"
    body, text = page([400] * 6)
    teaser = "<article><h2>More</h2><p>A short teaser</p></article>"
    assert page_text.main_text(f"<body>{links}<div>{body}</div>{links}{teaser}</body>") == text
    for tag in ("p", "div"):
        body, text = page([20, 300, 300, 300, 5000, 300, 300, 300, 30], tag)
        assert page_text.main_text(f"<body>{links}<div>{body}</div>{links}</body>") == text
    parts = [page([20, 300, 300]), page([20, 9000]), page([20, 300, 300]), page([20, 300, 300])]
    sections = "".join(f"<section>{body}</section>" for body, _ in parts)
    assert page_text.main_text(f"<body>{links}<div>{sections}</div></body>") == "\n".join(text for _, text in parts)


def test_layout_names_do_not_drop_the_text():
    body = "".join(f"<p>{'word ' * 60}</p>" for _ in range(3))
    text = "\n".join([("word " * 60).strip()] * 3)
    for names, inner in (("content has-sidebar", body), ("post no-sidebar", body), ("article share", body),
                         ("layout sidebar-left", f"<article>{body}</article>")):
        page = f'<body><nav>Menu</nav><div class="{names}">{inner}</div><div class="comments"><p>Nice</p></div></body>'
        assert page_text.main_text(page) == text
    assert page_text.main_text('<div class="cookie-notice">We use cookies</div>') == ""


def test_a_fingerprint_does_not_depend_on_other_texts():
    rng = random.Random(12)
    texts = ["".join(rng.choice("abc de") for _ in range(rng.choice([1, 2, 40, 400]))) for _ in range(60)]
    alone = [phrases.fingerprints([text])[0] for text in texts]
    for _ in range(5):
        order = rng.sample(range(60), 60)
        assert phrases.fingerprints([texts[i] for i in order]) == [alone[i] for i in order]


def test_repeated_runs_equal_brute_force(spark):
    rng = random.Random(21)
    made_up = [" ".join(f"w{i}{j}" for j in range(rng.randint(1, 6))) for i in range(12)] + ["", " "]
    texts = ["\n".join(rng.choice(made_up) for _ in range(rng.randint(1, 14))) for _ in range(60)]
    texts = [text for text in dict.fromkeys(texts) if text.strip()]
    least, seen, want = 8, set(), []
    for text in texts:  # every run of lines with enough words that also lies earlier
        units = [" ".join(unit.split()) for unit in lines.split_units(text)]
        gone, new = set(), []
        for start in range(len(units)):
            for end in range(start + 1, len(units) + 1):
                run = tuple(units[start:end])
                if sum(len(unit.split()) for unit in run) >= least:
                    if run in seen or any(run == other and at + len(run) <= start for at, other in new):
                        gone |= set(range(start, end))
                    new.append((start, run))
        seen |= {run for _, run in new}
        want.append("\n".join(u for i, u in enumerate(lines.split_units(text)) if i not in gone))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(table(lines.without_repeated_runs(docs, least), "doc_id", "text"))
    assert got == dict(enumerate(want))


def test_a_run_one_word_short_stays(spark):
    words = " ".join(f"w{i}" for i in range(49))
    docs = [(1, words), (2, f"\n{words}"), (3, f" \n\n{words}\nend"), (4, f"{words} more"), (5, f"\n{words} more\nend")]
    got = dict(table(lines.without_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string")), "doc_id", "text"))
    assert got == {**dict(docs), 5: "end"}


def test_columns_may_have_any_name(spark):
    names = ["doc", "copy", "runs", "cut", "id", "_id", "_doc", "_copy", "_from", "_to", "_cut", "root", "bits"]
    docs = spark.createDataFrame([(i, LONG, *range(len(names))) for i in (1, 2)],
                                 "doc_id long, text string, " + ", ".join(f"{name} long" for name in names))
    cut = lines.without_repeated_runs(docs)
    assert cut.columns == [*docs.columns, "lines_removed"]
    assert sorted((r["text"], r["_doc"]) for r in cut.collect()) == [("", 6), (LONG, 6)]
    assert [tuple(r)[2:] for r in simhash.keep_one(docs).collect()] == [tuple(range(len(names)))]


def test_long_chains_contract_in_few_rounds(spark, monkeypatch):
    drawn = []
    monkeypatch.setattr(components, "count", lambda: iter(lambda: drawn.append(1) or len(drawn), 0))
    chain = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    roots = components.connected_components(chain)
    assert roots.count() == 301 and roots.select("root").distinct().count() == 1
    assert len(drawn) <= 20


def test_vectors_of_different_lengths_are_refused(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="different lengths"):
        vectors.nearest(rows, rows)


def test_pipeline_takes_odd_and_empty_tables(spark, odd, tmp_path):
    import corpus_pipeline

    odd.write.parquet(f"{tmp_path}/odd/documents.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, f"{tmp_path}/odd").collect()}
    assert {1, 5, 6, 7, None} == kept
    odd.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    for result in (simhash.near_duplicate_groups(none), lines.without_repeated_runs(none),
                   phrases.compare_with_edits(none), personal.scan(none),
                   pieces.encode_documents(none, pieces.read_model())):
        assert result.count() == 0
    assert language.identify(none, language.train(none)).count() == 0
