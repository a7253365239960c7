"""Search, fingerprints and the manifest against brute force on small tables.

All texts are made up for the tests; other columns have names that the
operators use themselves.
"""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from blocksample.llm.fingerprints import fingerprinted_documents
from blocksample.llm.lexical_search import best_documents
from blocksample.llm.merkle import addresses, audited_documents, subtree_nodes

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, id int, terms int, leaf int, range int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["Stone", "river", "Über", "a", "the", "漢字", "x1"] + [f"w{i}" for i in range(60)]
    texts = [None, "", "  \n", "the", "?!"] + [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    texts += texts[8:12] + [" ".join(rng.choices(words, k=9000))]
    langs = [None, "en", "en", "en", "é", "Z"]
    return [(i * 3, None if i % 7 == 0 else "s", langs[i % 6], None if t is None else len(t), t, 1, 2, 3, 4)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _terms(text):
    plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", plain)


def test_search(spark, docs, rows):
    items = [(1, "The river, über w1 w2"), (2, None), (3, "no such words"), (4, "W5 w6"), (4, "w7 w5"), (None, "漢字 x1 x1")]
    table = spark.createDataFrame(items, "item_id int, text string")
    counts = {r[0]: collections.Counter(_terms(r[4])) for r in rows if _terms(r[4])}
    n = len(counts)
    total = sum(sum(c.values()) for c in counts.values())
    df = collections.Counter(t for c in counts.values() for t in c)
    want = set()
    for item in {i for i, _ in items}:
        query, scores = {t for i, text in items if i == item for t in _terms(text)}, []
        for doc, c in counts.items():
            m = 100 - 90 + (90 * sum(c.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in query if c[t])
            scores += [(-score, doc)] * (score > 0)
        want |= {(item, k, doc, -s) for k, (s, doc) in enumerate(sorted(scores)[:10], 1)}
    assert {tuple(r) for r in best_documents(docs, table).collect()} == want and want
    assert best_documents(docs.limit(0), table).count() == best_documents(docs, table.limit(0)).count() == 0


def test_fingerprints(spark, docs, rows):
    found = {r.doc_id: r for r in fingerprinted_documents(docs).collect()}
    texts = [r[4] or "" for r in rows]
    assert sorted(found) == [r[0] for r in rows]
    by_text, errors = {}, []
    for i, (row, text) in enumerate(zip(rows, texts)):
        following, r = texts[(i + 1) % len(texts)], found[row[0]]
        replaced = len(text) // 4
        edited = text[:len(text) - replaced] + following[:replaced]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint
        for other, near in ((edited, r.near_edited), (following, r.near_next)):
            a, b = (collections.Counter(re.findall(r"[㐀-鿿]|[^\s㐀-鿿]+", t.lower())) for t in (text, other))
            errors.append(near - (sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.12
    assert fingerprinted_documents(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b")], "doc_id long, text string")
    assert [(r.doc_id, r.near_next) for r in fingerprinted_documents(odd).orderBy("doc_id").collect()] == [
        (None, 1.0), (5, 1.0), (5, 1.0)]


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def _siblings(levels, at):
    for nodes in levels[:-1]:
        start = at // 8 * 8
        yield "".join(nodes[start:at]), "".join(nodes[at + 1:start + 8])
        at //= 8


def test_manifest(docs, rows):
    def leaf(row, text):
        return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], row[2], row[3], text)))

    groups = collections.defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_levels([leaf(r, r[4]) for r in groups[lang]]) for lang in langs]
    top = _levels([t[-1][0] for t in trees])
    want = set()
    for g, lang in enumerate(langs):
        for i, row in enumerate(groups[lang]):
            path = [*_siblings(trees[g], i), *_siblings(top, g)]
            text = row[4]
            if zlib.crc32(str(row[0]).encode()) % 3 == 0 and text:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            node = leaf(row, text)
            for before, after in path:
                node = _digest(before + node + after)
            want.add((row[0], trees[g][0][i], trees[g][-1][0], top[-1][0], _digest("".join(a + b for a, b in path)), node,
                      node == top[-1][0]))
    for levels in (1, 4):  # of parents in a stored subtree
        assert {tuple(r) for r in audited_documents(docs, levels).collect()} == want
    assert {r[-1] for r in want} == {True, False}
    assert audited_documents(docs.limit(0)).count() == 0


def test_van_emde_boas_order():
    for levels in range(1, 6):
        places = [addresses(d, np.arange(8 ** d), levels) for d in range(levels)]
        assert sorted(np.concatenate(places)) == list(range(subtree_nodes(levels)))
    # The top two levels of four come first, then the eight-leaf trees one by one.
    assert [addresses(d, np.array([1]), 4).tolist() for d in range(1, 4)] == [[2], [18], [11]]
