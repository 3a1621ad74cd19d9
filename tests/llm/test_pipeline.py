"""The corpus pipeline on small made-up tables, and texts beside their neighbours."""

import random

import corpus_pipeline
from pedalcast.llm import curriculum, neighbours, warc


def made_up_documents(spark, count=120):
    r = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(r.choice(words) for _ in range(r.randint(1, 90))) for _ in range(count)]
    texts[7], texts[8], texts[9] = texts[3], None, ""
    rows = [(i, t, "en", r.choice("abc"), len(t or ""), 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_words int, n_removed int")


def test_tokens_keep_the_training_order(spark, tmp_path):
    docs = made_up_documents(spark)
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(str(tmp_path / "mix"))
    tokens = corpus_pipeline.tokenize(spark, spark.read.parquet(str(tmp_path / "mix")), "").collect()
    due = {r.doc_id: r.position for r in curriculum.mix(docs, ["doc_id"]).select("row.doc_id", "position").collect()}
    seen = list(dict.fromkeys(r.doc_id for r in sorted(tokens, key=lambda r: r.position)))
    assert len({r.position for r in tokens}) == len(tokens) > 100
    assert [due[i] for i in seen] == sorted(due[i] for i in seen)


def test_whole_pipeline_with_clashing_columns(spark, tmp_path):
    docs = made_up_documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in tokens}
    assert {3, 7} & kept == {3} and len(kept) > 80 and all(r.n_tokens == len(r.ids) for r in tokens)


def test_texts_meet_the_next_one(spark):
    docs = made_up_documents(spark).select("doc_id", "text")
    found = {r.doc_id: r.edited for r in neighbours.changed_by_next(docs, lambda a, b: f"{a}|{b}", 7).where("own").collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert found == {i: f"{t}|{texts[(i - 1) % len(texts)]}" for i, t in texts.items()}
    told = neighbours.fingerprints_beside_next(neighbours.changed_by_next(docs, lambda a, b: a, 7)).collect()
    assert len(told) == len(texts) and all(r.near_edited == 1 for r in told)
    assert neighbours.changed_by_next(docs.limit(0), lambda a, b: a, 7).count() == 0


def test_archives_keep_pages_with_very_long_addresses(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/" + "x" * 70_000, "<p>one</p>"), (2, "http://b/", "<p>two</p>")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "warc"), str(tmp_path / "links"))
    records = warc.read_archives(spark, str(tmp_path / "warc")).collect()
    assert sorted(len(r.url) for r in records) == [9, 70_009] and not any(r.problem for r in records)
