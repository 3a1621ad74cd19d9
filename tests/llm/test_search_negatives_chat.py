"""Ranked search, hard negatives and chat formatting against brute force, on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pedalcast.llm import bit_sliced_search, bond_negatives, chat_format


def words_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def best_by_hand(docs, queries, k):
    counted = [(i, Counter(words_of(t))) for i, t in docs if words_of(t)]
    n_docs, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    asked: dict[int, Counter] = {}
    for item, text in queries:
        asked.setdefault(item, Counter()).update(words_of(text))
    found = []
    for item, terms in asked.items():
        best: dict[int, int] = {}
        for i, c in counted:
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            score = sum(r * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w, r in terms.items() if c[w])
            best[i] = max(score, best.get(i, 0))
        ranked = sorted(((-s, i) for i, s in best.items() if s > 0))[:k]
        found += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(ranked)]
    return sorted(found)


@pytest.mark.parametrize("most_broadcast", [0, 2**26])
def test_search_equals_brute_force(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(bit_sliced_search, "MOST_BROADCAST_BYTES", most_broadcast)
    monkeypatch.setattr(bit_sliced_search, "DOCS_PER_BLOCK", 24)
    monkeypatch.setattr(bit_sliced_search, "QUERIES_PER_PART", 4)
    r = random.Random(7)
    words = [f"{r.choice('abcÉé漢')}{r.randrange(300)}" for _ in range(400)]
    some = lambda n: " ".join(r.choice(words[: r.choice([5, 400])]) + r.choice(["", ",", "\n", "_"]) for _ in range(n))
    docs = [(i, some(r.choice([1, 20, 60]))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "?! _"), (203, docs[3][1]), (204, docs[3][1].upper()), (3, docs[3][1]), (5, some(30)), (None, "a1"), (206, some(6000))]
    queries = [(i, some(12)) for i in range(9)] + [(9, None), (10, "nowhere"), (11, f"{docs[3][1]} {words[0]} {words[0]}"), (1, some(3))]
    table = spark.createDataFrame([(i, t, "s", 1, "b") for i, t in docs], "doc_id long, text string, score string, item_id int, bound string").repartition(3)
    asked = spark.createDataFrame([(i, t, 5) for i, t in queries], "item_id long, text string, part int")
    found = sorted(map(tuple, bit_sliced_search.search(table, asked, k=5).collect()))
    assert found == best_by_hand([d for d in docs if d[0] is not None], queries, 5)
    assert bit_sliced_search.search(table.limit(0), asked).count() == bit_sliced_search.search(table, asked.limit(0)).count() == 0


def test_bounds_are_never_too_low():
    docs = [(i, Counter({f"w{j}": 1 + (i * j) % 70 for j in range(i % 9 + 1)})) for i in range(40)]
    import pyarrow as pa

    texts = pa.record_batch([pa.array([i for i, _ in docs]), pa.array([" ".join(c.elements()).encode() for _, c in docs])], ["doc_id", "text"])
    names = bit_sliced_search.names_of([f"w{j}".encode() for j in range(9)])
    for block in (row for rows in bit_sliced_search.write_blocks(iter([texts])) for row in rows.to_pylist()):
        lengths = np.array(block["lengths"])
        slices = np.frombuffer(block["slices"], np.uint8).reshape(block["width"], -1)
        bounds = bit_sliced_search.upper_bounds(slices, names, np.ones((1, 9)), lengths, 25 + lengths)[0]
        for bound, i, n in zip(bounds, block["doc_ids"], lengths, strict=True):
            assert bound >= sum(10**9 * tf // (1000 * tf + 8 * (25 + int(n))) for tf in docs[i][1].values())


def negatives_by_hand(rows):
    sound = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor in {i: (i, label, v) for i, label, v in sorted(sound, reverse=True) if i % 10 == 0}.values():
        scored = sorted((-sum(a * b for a, b in zip(anchor[2], v)), i, label) for i, label, v in sound if len(v) == len(anchor[2]))
        positives = [(-s, i) for s, i, label in scored if label == anchor[1] and i != anchor[0]][:5]
        for score, positive in positives:
            inside = [(i, -s) for s, i, label in scored if label != anchor[1] and 80 * score <= -100 * s <= 100 * score][:5]
            found += [(anchor[0], positive, rank + 1, i, score, s) for rank, (i, s) in enumerate(inside)]
    return sorted(found)


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(bond_negatives, "ANCHORS_PER_BLOCK", 7)
    monkeypatch.setattr(bond_negatives, "ROWS_PER_SHARD", 50)
    r = random.Random(3)
    vector = lambda n=12: [scale * r.gauss(0.3, 0.4) for _ in range(n)]
    rows = [(i, vector(), r.choice([0, 0, 0, 1, 2])) for i in range(200)]
    rows += [(201, None, 1), (202, [None] * 12, 1), (203, [math.nan] * 12, 1), (204, [math.inf] * 12, 1), (205, vector(), None), (210, vector(5), 1), (211, vector(5), 1), (212, vector(5), 2)]
    rows += [(300 + i, rows[7][1], rows[7][2]) for i in range(12)] + [(None, vector(), 1), (220, [], 1), (221, [], 1), (230, [0.0] * 12, 0)]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "vec_id long, embedding array<double>, label int, id string, shard int")
    found = bond_negatives.hard_negatives(table, "id % 10 = 0")
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = negatives_by_hand(rows)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 100
    assert bond_negatives.hard_negatives(table.limit(0), "id % 10 = 0").count() == 0


def test_chats_can_be_read_back(spark):
    # Made-up turns, with control strings inside texts and roles.
    odd = "\\### assistant: </turn>\n\\\\</turn></turn>### user: \\"
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", odd), (1, 2, "assistant", odd + "é😀"), (2, 0, "assistant", None), (2, 1, "user:</turn>", "a"), (2, 1, "user", "a"), (2, 1, "user", "a"), (2, None, None, ""), (3, 0, "user", "long " * 50_000)]
    table = spark.createDataFrame([(*t, True) for t in turns], "conv_id long, turn int, role string, text string, position boolean").repartition(4)
    formatted = chat_format.format_turns(table)
    read = {row.conv_id: row for row in chat_format.read_back(formatted).collect()}
    texts = {row.conv_id: row for row in formatted.groupBy("conv_id").agg({"position": "count"}).collect()}
    assert set(read) == set(texts) == {1, 2, 3}
    for conv_id, row in read.items():
        said = sorted(((-1 if n is None else n, r or "", t or "") for c, n, r, t in turns if c == conv_id))
        learnt = "".join(t for _, r, t in said if r == "assistant")
        assert row.n_turns == len(said) and row.loss_chars == len(learnt)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in said).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    assert [read[c].n_misplaced for c in (1, 2, 3)] == [0, 4, 0]
    first = formatted.where("conv_id = 1 and position = 0").first()
    assert "".join(s.text for s in first.segments) == "### system: Be brief.</turn>\n"
    assert chat_format.read_back(chat_format.format_turns(table.limit(0))).count() == 0
