"""Corpus operators against brute-force versions, round trips and labels, on small made-up rows."""

import gzip
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from pedalcast.llm import byte_convolution, curriculum, dart_minhash, html_regions, noisy_toxicity, phrase_fingerprints, recompression, sentencepiece_bpe, topk, warc

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, bucket string, part string, row string"


def some_docs(spark, texts, sources=None):
    """Rows with columns whose names the operators use themselves."""
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], len(t or ""), "s", "b", "p", "r") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def made_up_texts(count=60, seed=1):
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeéü") for _ in range(r.randint(1, 6))) for _ in range(400)]
    passage = [r.choice(words) for _ in range(35)]
    texts = [" ".join(r.choice(words) for _ in range(r.randint(0, 120))) for _ in range(count)]
    for i in range(0, count, 5):
        texts[i] = f"{texts[i]}\n{' '.join(passage)}\t{texts[i][:40]}"
    texts += [None, "", " \n ", "no " * 70, "no " * 60 + "end", texts[3], texts[3], texts[1] + " more", "one two three", "one two three"]
    return texts


def test_subword_ids_equal_the_library(spark):
    library, r = sentencepiece.SentencePieceProcessor(model_file=MODEL), random.Random(2)
    pool = [*"aeinrst  ▁\n\t.,!09éü漢ß😀<>x", "the", "ing", "   ", "<s>", "<0x41>", "\r\n"]
    texts = ["".join(r.choice(pool) for _ in range(r.randint(0, 50))) for _ in range(400)] + ["", None, " ", " " * 70, "a" * 3000, "word " * 2000]
    found = sentencepiece_bpe.encode_documents(some_docs(spark, texts), sentencepiece_bpe.Vocabulary.load(MODEL)).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "")
        assert row.ids == ids and row.decoded == library.decode(ids)


def test_repeats_equal_brute_force(spark):
    texts, seen, expected = made_up_texts(), set(), {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        expected[i] = " ".join(w for w, g in zip(words, gone, strict=True) if not g), len(words), sum(gone)
    docs = some_docs(spark, texts)
    found = recompression.remove_repeats(docs, buckets=5)
    assert found.columns == [*docs.columns, "n_words", "n_removed"]
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found.collect()} == expected
    assert sum(x[2] for x in expected.values()) > 200
    assert recompression.remove_repeats(docs.limit(0)).count() == 0


def test_long_words_keep_different_names():
    import pyarrow as pa

    # made up: words of this form have equal polynomial hashes modulo 2**64, whatever the base
    one = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    other = one.translate(str.maketrans("ab", "ba"))
    names = recompression.Words(pa.array([f"{one} x {other}", one])).symbols
    assert names[1] != names[3] and names[1] == names[5]


def versions_of_one_text(count, seed=3):
    """Texts that differ from each other by about as much as near-duplicates may."""
    r = random.Random(seed)
    base = [f"w{r.randrange(5000)}" for _ in range(300)]
    versions = [list(base) for _ in range(count)]
    for version in versions:
        for _ in range(r.randint(4, 5)):
            version[r.randrange(300)] = f"w{r.randrange(5000)}"
    return [" ".join(v) for v in versions]


@pytest.mark.parametrize("block", [dart_minhash.BLOCK, 30_000])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(dart_minhash, "BLOCK", block)
    texts = made_up_texts()
    texts += [" ".join(texts[k].split()[:-2]) for k in (5, 10, 15)]
    texts += versions_of_one_text(80)
    sets = []
    for text in texts:
        w = (text or "").split()
        sets.append(Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) if len(w) > 4 else Counter([tuple(w)] if w else []))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = sum((sets[a] & sets[b]).values())
            every = sum(sets[a].values()) + sum(sets[b].values()) - both
            if (texts[a] or "") == (texts[b] or "") or every and both / every >= 0.8:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = some_docs(spark, texts)
    assert {r.doc_id: r.class_id for r in dart_minhash.near_duplicates(docs).collect()} == dict(enumerate(group))
    assert dart_minhash.near_duplicates(docs.limit(0)).count() == 0


def test_dart_agreement_follows_similarity():
    import pyarrow as pa

    words = [f"w{i}" for i in range(600)]
    owner, names = dart_minhash.regions(pa.array([" ".join(words), " ".join(words[:540])]))
    darts = dart_minhash.signatures(owner, names, 2)
    assert abs((darts[0] == darts[1]).mean() - 536 / 596) < 0.12


def test_fingerprints(spark):
    texts = made_up_texts()
    alone = [phrase_fingerprints.fingerprint_all([t])[0] for t in texts]
    assert alone == phrase_fingerprints.fingerprint_all(texts)
    r = random.Random(4)
    long = "".join(r.choice("abcdefgh ") for _ in range(6000))
    one, moved, other = phrase_fingerprints.fingerprint_all([long, "xyz" + long, long[::-1]])
    assert phrase_fingerprints.likeness(one, moved) > 0.9 > 0.1 > phrase_fingerprints.likeness(one, other)
    rows = phrase_fingerprints.add_fingerprints(some_docs(spark, texts), {"text": "print"}, ["doc_id"]).collect()
    assert {r.doc_id: r.print for r in rows} == dict(enumerate(alone))


def test_mix_reaches_targets(spark):
    r = random.Random(5)
    texts = ["w " * r.randint(0, 30) for _ in range(300)] + [None, "big " * 400]
    sources = [r.choice(["b", "a", None, "c", "c", "c", "c"]) for _ in texts]
    docs = some_docs(spark, texts, sources)
    rows = curriculum.mix(docs, ["doc_id", "source"]).collect()
    size, taken, target = Counter(), Counter(), {}
    for row in rows:
        size[row.row.source] += row["size"]
        taken[row.row.source] += row.taken
        target[row.row.source] = row.target
        assert row["size"] == len((texts[row.row.doc_id] or "").split()) and 0 <= row.taken <= 3 * row["size"]
    weights, full = dict(zip(["a", "b", "c", None], [1, 2, 3, 1], strict=True)), set()
    while True:
        left = sum(size.values()) - sum(3 * size[s] for s in full)
        expected = {s: 3 * size[s] if s in full else left * w / sum(weights[x] for x in weights if x not in full) for s, w in weights.items()}
        if not (over := {s for s in weights if s not in full and expected[s] > 3 * size[s]}):
            break
        full |= over
    assert target == pytest.approx(expected) and all(abs(taken[s] - target[s]) <= 1 for s in target)
    mixed = curriculum.training_rows(docs)
    assert mixed.columns == docs.columns
    assert Counter({s: n for s, n in taken.items() if n}) == sum((Counter({x.source: len(x.text.split())}) for x in mixed.collect()), Counter())
    assert curriculum.mix(docs.limit(0), ["doc_id"]).count() == 0


def test_top_k_equals_brute_force(spark):
    r = np.random.default_rng(6)
    vectors = [[float(x) for x in np.round(r.normal(size=4), 1)] for _ in range(120)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(200, None), (201, [1.0, None, 1.0, 1.0]), (202, [float("nan")] * 4)]
    table = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v")
    found = {(x.query_id, x.rank): (x.vec_id, x.score) for x in topk.top_k(table, table.where("id % 50 = 0"), 5, shards=7).collect()}
    whole = np.floor(256 * np.array(vectors)).astype(int)
    for q in (0, 50, 100):
        order = sorted((-int(whole[q] @ whole[i]), i) for i in range(len(vectors)) if i != q)[:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, -s) for s, i in order]
    assert len(found) == 15
    for sizes in ({"shards": 1}, {"shards": 3, "queries_per_group": 1}):
        again = topk.top_k(table, table.where("id % 50 = 0"), 5, **sizes).collect()
        assert {(x.query_id, x.rank): (x.vec_id, x.score) for x in again} == found
    assert topk.top_k(table.limit(0), table.limit(0)).count() == 0


def test_main_text(spark):
    shell = "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>%s<footer>&copy; us</footer></body></html>"
    article = '<article><h1>A  title</h1><p>First &amp; <b>bo</b>ld<br>line.<aside>See also</aside><p>Last</p></article><div id="comments"><p>Nice!</p></div>'
    pages = [(1, "u", shell % article), (2, "u", shell % article.replace("article", "div")), (3, None, None), (4, "u", ""), (5, "u", "<p>cut <a hre")]
    found = {x.page_id: x.text for x in html_regions.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    text = "A title\nFirst & bold line.\nLast"
    assert found == {1: text, 2: text, 3: "", 4: "", 5: "cut"}
    wrappers = ['<div style="overflow:hidden">%s</div>', '<div class="content no-sidebar">%s</div>', '<div id=has-sidebar>%s</div>', "<form><div class=widget>%s</div></form>", "<main><form>%s</form></main>"]
    asides = ['<div hidden="">%s</div>', '<div class="box sidebar">%s</div>']
    costs = html_regions.tag_costs(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert [html_regions.main_text(shell % (w % article), costs) for w in wrappers] == [text] * 5
    assert [html_regions.main_text(shell % (article + w % "<article>Read this</article>"), costs) for w in asides] == [text] * 2


def test_articles_stay_whole():
    costs = {"": 1.0, "a": -4.0, "li": -4.0, "div": -1.0}
    menu = "<nav><a href=/x>Menu</a></nav><div><ul><li><a>Go</a></li></ul></div>"
    cases = {
        "<h1>Title here</h1><p>Some text of it.</p><ul><li><a>One</a></li><li><a>Two</a></li></ul>": "Title here\nSome text of it.\nOne\nTwo",
        "<p title=Don't>It is here.</p><p>It isn't there.</p>": "It is here.\nIt isn't there.",
        "<p title='a > b' id=\"x>y\">Words</p><section id=search><h2>Search</h2><p>How it works.</p></section>": "Words\nSearch\nHow it works.",
        "<p>Some more words</p><div id=search><input></div><section class=related><p>More</p></section><p>End</p>": "Some more words\nEnd",
    }
    for article, text in cases.items():
        assert html_regions.main_text(f"<body>{menu}<article>{article}</article>{menu}</body>", costs) == text


def test_best_stretch_equals_brute_force():
    r = random.Random(9)
    for _ in range(300):
        values = [r.randint(-4, 4) for _ in range(r.randint(0, 12))]
        start, end = html_regions.best_stretch(values)
        assert sum(values[start:end]) == max([0, *(sum(values[a:b]) for a in range(len(values)) for b in range(a, len(values) + 1))])


def test_learned_costs_find_unmarked_articles(spark):
    """Menus and boxes whose names say nothing are told from the article by what marked pages teach."""
    r = random.Random(10)
    some = lambda n: " ".join(r.choice(["bo", "ka", "li", "mu"]) for _ in range(n))
    bodies = [[some(r.randint(5, 60)) for _ in range(r.randint(1, 6))] for _ in range(40)]
    page = "<body><div class=zq><ul><li><a href=/>%s</a></li></ul></div><div class=top>%s</div><{0}>%s</{0}><div class=low>%s</div></body>"
    built = [page % (some(2), some(12), "".join(f"<p>{x}</p>" for x in body), some(9)) for body in bodies]
    costs = html_regions.tag_costs(spark.createDataFrame([(x.format("article"),) for x in built[:20]], "html string"))
    for html, body in zip(built[20:], bodies[20:], strict=True):
        assert html_regions.main_text(html.format("div"), costs) == html_regions.main_text(html.format("article"), costs) == "\n".join(body)
        assert html_regions.main_text(html.format("div"), {"": 1.0}) != "\n".join(body)
    assert html_regions.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_archives_round_trip_and_salvage(spark, tmp_path):
    same = "<p>é</p>" * 200
    pages = [(1, "http://a/ b", same), (2, None, same), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "x\r\n\r\nWARC/1.1\r\n" * 100)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/warc", f"{tmp_path}/links")
    found = {int(x.record_id.split(":")[-1]): x for x in warc.read_archives(spark, f"{tmp_path}/warc").collect()}
    assert {k: (v.type, v.refers_to) for k, v in found.items()} == {1: ("revisit", "urn:page:2"), **{k: ("response", None) for k in range(2, 7)}}
    assert found[1].payload_bytes == len(same.encode()) and found[6].payload.decode() == pages[5][2] and found[1].payload_digest == found[2].payload_digest
    # bytes damaged on purpose: the records behind the damage come back, the rest is reported
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "warc").glob("part-*")))
    whole = list(warc.read_archive(data))
    at = whole[2].offset
    damaged = data[: at + 3] + b"??" + data[at + 5 :]
    after = list(warc.read_archive(damaged))
    assert [x.type for x in after].count("gap") == 1 and len(after) == len(whole) and sum(x.length for x in after) == len(damaged)
    members = [gzip.compress(data[x.offset : x.offset + x.length]) for x in whole]
    broken = members[0] + members[1][:40] + b"\0\0\0" + members[1][43:] + b"".join(members[2:])
    again = list(warc.read_archive(broken))
    assert [x.record_id for x in again if x.type != "gap"] == [x.record_id for i, x in enumerate(whole) if i != 1] and again[1].length == len(members[1])
    # damage at the start, made up too: a long stretch before the first whole member, and a plain file that holds a compressed payload
    late = list(warc.read_archive(b"\0" * 100_000 + b"".join(members[1:])))
    assert [x.record_id for x in late] == [None, *(x.record_id for x in whole[1:])] and late[0].length == 100_000
    packed = gzip.compress(b"no record")
    plain = list(warc.read_archive(b"?ARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(packed), packed) + data))
    assert [x.record_id for x in plain] == [None, *(x.record_id for x in whole)]


def labelled(spark, bad, good, column):
    """Made-up documents, every third of the first kind; label 1 goes to ``good`` for quality and to ``bad`` for toxicity."""
    r = random.Random(7)
    words = ["".join(r.choice("aeioubdgklmnrst") for _ in range(r.randint(2, 8))) for _ in range(900)]
    texts = [(bad if i % 3 == 0 else good)([r.choice(words) for _ in range(r.randint(5, 60))], r) for i in range(900)]
    labels = spark.createDataFrame([(i, int((i % 3 == 0) == (column == "toxic"))) for i in range(900)], f"doc_id long, {column} int")
    return some_docs(spark, [*texts, None, ""]), labels


def test_toxicity_sees_through_disguise(spark):
    docs, labels = labelled(spark, lambda w, r: " ".join([*w, r.choice(["idiot", "moron", "loser"])]), lambda w, r: " ".join(w), "toxic")
    model = noisy_toxicity.train(docs, labels)
    scored = noisy_toxicity.score(docs, model, name="score").collect()
    assert len(scored) == 902 and np.mean([(x.score >= 0.5) == (x.doc_id % 3 == 0 and x.doc_id < 900) for x in scored]) > 0.97
    disguised = noisy_toxicity.score(some_docs(spark, ["you are a m0r0n today", "such an i d i o t really", "what a looooser he is", "a nice day for all"]), model).collect()
    assert [x.toxicity > 0.5 for x in sorted(disguised, key=lambda x: x.doc_id)] == [True, True, True, False]
    assert noisy_toxicity.score(docs.limit(0), model).count() == 0
    # spellings made up for the test: signs for the first or last letter, and doubled letters
    edges = ["you are a !diot today", "what a |oser he is", 'such an "idio+!" really', "you (($tupid)) iiddiioott", "a nice (day) for all!"]
    scores = {x.doc_id: x.toxicity for x in noisy_toxicity.score(some_docs(spark, edges), model).collect()}
    assert [scores[i] > 0.5 for i in range(5)] == [True, True, True, True, False]
    # made up too: spaced letters that spell several words
    spaced = ["what a l o s e r", "he is a m o r o n", " ".join("wearealltoldthatyouareanidiotandthatthisisknowntoall"), " ".join("aniceday")]
    scores = {x.doc_id: x.toxicity for x in noisy_toxicity.score(some_docs(spark, spaced), model).collect()}
    assert [scores[i] > 0.5 for i in range(4)] == [True, True, True, False]


@pytest.mark.parametrize("toxic", [None, 1])
def test_all_documents_stay_without_a_toxicity_model(spark, tmp_path, toxic):
    docs = some_docs(spark, ["a nice day", "another day", None] * 10)
    spark.createDataFrame([(i, toxic) for i in range(30)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 30


def test_quality_on_held_out_texts(spark):
    docs, labels = labelled(spark, lambda w, r: " ".join(x for x in w for _ in range(6)), lambda w, r: " ".join(w), "quality")
    scored = byte_convolution.score(docs, byte_convolution.train(docs, labels)).collect()
    held = [x for x in scored if zlib.crc32(str(x.doc_id).encode()) % 5 == 0 and x.doc_id < 900]
    assert len(scored) == 902 and np.mean([(x.quality >= 0.5) == (x.doc_id % 3 != 0) for x in held]) > 0.95
    model = byte_convolution.new_model()
    text = bytes(random.Random(8).choices(range(97, 123), k=2 * byte_convolution.BLOCK + 77))
    assert np.allclose(byte_convolution.score_texts(model, [text]), byte_convolution.probability(model, byte_convolution.forward(model, *byte_convolution.rows_of([text]))[1]), atol=1e-3)
