"""Corpus operators against brute force on small tables with odd rows.

All texts are made up for the tests.
"""

import base64
import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from blocksample.llm import near_dedup, packing, passages, token_totals
from blocksample.llm.components import connected_components
from blocksample.llm.decontamination import contaminated_documents
from blocksample.llm.exact_dedup import drop_exact_copies, exact_copies
from blocksample.llm.near_dedup import drop_near_copies, near_copies
from blocksample.llm.passages import repeated_passages
from blocksample.llm.quality import quality_score, scored_documents
from blocksample.llm.sharding import assign_shards
from blocksample.llm.suffixes import suffix_array
from blocksample.llm.token_files import document_digests, read_token_file, write_token_files
from blocksample.llm.token_totals import (commit_changes, corpus_token_totals, deleted, inserted, read_totals,
                                           revised)
from blocksample.llm.tokens import tokenizer_path
from blocksample.llm.warc import LoserTree, archived_pages, merge_runs, write_archives
from corpus_pipeline import drop_benchmark_text

# Columns named like the operators' own must not disturb them.
SCHEMA = "doc_id long, text string, hash string, row int, node int, id int, s int"


def _prose(rng, n):
    return " ".join(rng.choice(["river", "stone", "Über", "cloud,", "tin", "a"]) + str(rng.randint(0, 400)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = _prose(rng, 60).split(" ")
    out = [None, "", " ", "one", "two  words \n\n x", _prose(rng, 9000), *[_prose(rng, rng.randint(1, 200)) for _ in range(30)]]
    for i in range(110):  # a group larger than one comparison block
        copy = list(base)
        for _ in range(i % 5):
            copy[rng.randrange(len(copy))] = f"edit{i}"
        out.append(" ".join(copy))
    return out + out[-20:] + [out[8]] * 15 + [_prose(rng, 30) + " " + out[9] + " end"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2, 3, 4) for i, t in enumerate(texts)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(spark, docs, texts, empty):
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    rows = exact_copies(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        same = groups[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {max(g) for g in groups.values()}
    assert exact_copies(empty).count() == 0 and drop_exact_copies(empty).count() == 0
    odd = spark.createDataFrame([(None, "t"), (None, "t"), (1, "u"), (1, "u")], "doc_id long, text string")
    assert sorted(r.kept for r in exact_copies(odd).collect()) == [False, False, True, True]


def test_shards(docs, texts, empty):
    rows = assign_shards(docs, 5).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 5) and r.size == len((texts[r.doc_id] or "").encode()) + 1
        assert r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(empty, 5).count() == 0


def test_token_files(spark, docs, texts, empty, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    files = write_token_files(docs, path, str(tmp_path / "t"))
    rows = sorted(document_digests(files).collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_file(path), 0
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    expected = {}
    for r, text in zip(rows, texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        expected[r.doc_id] = ids
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += r.n_tokens
    found = {i: ids for f in files.collect() for i, _, ids in read_token_file(f.path, [3, 7])}
    assert found == {3: expected[3], 7: expected[7]}
    assert document_digests(write_token_files(empty, path, str(tmp_path / "e"))).count() == 0


def test_packing(docs, texts, empty):
    path, capacity = tokenizer_path("word_bpe_49k.json"), 128
    plain = Tokenizer.from_file(path)
    rows = packing.packed_sequences(docs, path, capacity).collect()
    ids = [[*plain.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    assert sum(r.length for r in rows) == sum(map(len, ids))
    places = collections.defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())
        places[r.sequence_id].append((r.offset, r.length))
    for place in places.values():
        ends = [a + n for a, n in sorted(place)]
        assert [a for a, _ in sorted(place)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(places) <= packing.lower_bound(np.array([r.length for r in rows]), capacity) + 1
    assert packing.packed_sequences(empty, path, capacity).count() == 0


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(1)
    for _ in range(200):
        sizes = rng.integers(1, 31, rng.integers(1, 40))
        where, _ = packing.best_fit_decreasing(sizes, 30)
        assert packing.lower_bound(sizes, 30) <= where.max() + 1
        assert np.bincount(where, sizes).max() <= 30


def test_token_totals(spark, tmp_path):
    counts = lambda *rows: spark.createDataFrame(rows, "source string, lang string, tokenizer string, tokens long, bytes long")
    store = str(tmp_path / "totals")
    a, b, gone = ("s", "en", "v1", 10, 40), ("s", None, "v1", 5, 9), ("t", "en", "v1", 1, 1)
    assert commit_changes(inserted(counts(a, a, b, gone)), store, "one")
    assert not commit_changes(inserted(counts(a, a, b, gone)), store, "one")
    assert commit_changes(revised(counts(a), counts(("s", "en", "v1", 12, 40))), store, "two/..")
    assert commit_changes(deleted(counts(gone)), store, "three")
    assert {tuple(r) for r in read_totals(spark, store).collect()} == {("s", "en", "v1", 2, 22, 80), ("s", None, "v1", 1, 5, 9)}


def test_token_totals_after_a_crash(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "totals")
    rows = spark.createDataFrame([("s", "en", "v1", 10, 40)], "source string, lang string, tokenizer string, tokens long, bytes long")

    def crash(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(token_totals, "_publish", crash)
        with pytest.raises(RuntimeError):
            commit_changes(inserted(rows), store, "one")
    assert commit_changes(inserted(rows), store, "one")
    assert not token_totals._publish(spark, store, "one", "later")  # a committed batch keeps its attempt
    assert [tuple(r) for r in read_totals(spark, store).collect()] == [("s", "en", "v1", 1, 10, 40)]


def _expected_totals(rows):
    """Totals per source and language: of all rows, and with each text counted once."""
    plain = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    last = {}
    for i, (doc_id, text, _, _) in enumerate(rows):
        last[text or ""] = max(last.get(text or "", (-1, -1)), (-1 if doc_id is None else doc_id, i))
    totals = collections.defaultdict(lambda: np.zeros(6, int))
    for i, (_, text, source, lang) in enumerate(rows):
        one = [1, len(plain.encode(text or "", add_special_tokens=False).ids), len((text or "").encode())]
        totals[source, lang] += [*one, *(one if last[text or ""][1] == i else [0, 0, 0])]
    return {(*key, "byte_bpe_50k", *total.tolist()) for key, total in totals.items()}


def test_token_totals_cover_copies(spark, tmp_path):
    rows = [(1, "same words here", "web", "en"), (2, "same words here", "web", "en"), (3, "same words here", "books", "en"),
            (4, "other", "web", None), (5, None, "web", "en"), (6, "", "mail", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(
        str(tmp_path / "documents.parquet"))
    assert {tuple(r) for r in corpus_token_totals(spark, str(tmp_path)).collect()} == _expected_totals(rows)


def test_token_totals_with_null_and_repeated_ids(spark, tmp_path):
    rows = [(None, "no id", "web", "en"), (None, "nor here", "web", "en"), (7, "one text", "web", "en"),
            (7, "another text, longer", "web", "de"), (8, "twice", "web", "en"), (8, "twice", "web", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(
        str(tmp_path / "documents.parquet"))
    assert {tuple(r) for r in corpus_token_totals(spark, str(tmp_path)).collect()} == _expected_totals(rows)


def _words(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination(spark, docs, texts, empty):
    pick = texts[10].split(" ")
    items = [(1, " ".join((texts[5] or "").split(" ")[100:130])), (2, " ".join(pick[:4])), (3, "never seen here"),
             (4, None), (1, texts[5][:80]), (None, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    pattern, windows = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", collections.defaultdict(set)
    for item, text in items:
        w = _words(text, pattern)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item))
    rows = contaminated_documents(docs, table).collect()
    assert len(rows) == len(texts) and sum(r.contaminated for r in rows) >= 2
    for r in rows:
        w, hit, found = _words(texts[r.doc_id], pattern), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])]
        assert (r.n_words, r.n_hit, r.n_items) == (len(w), len(hit), len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert {i for s in r.spans for i in range(s["first"], s["last"] + 1)} == hit
    assert contaminated_documents(empty, table).count() == 0
    assert not any(r.contaminated for r in contaminated_documents(docs, table.limit(0)).collect())


def test_short_benchmark_items_drop_no_document(spark, tmp_path):
    item = "ten words of an item that a document may hold"
    spark.createDataFrame([(1, "of the"), (2, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "the end of the day"), (2, f"so {item} whole")], "doc_id long, text string")
    assert [r.doc_id for r in drop_benchmark_text(spark, docs, str(tmp_path)).collect()] == [1]


@pytest.mark.parametrize("size, hundredths", [(3, 85), (5, 80)])
def test_near_copies(docs, texts, empty, monkeypatch, size, hundredths):
    monkeypatch.setattr(near_dedup, "BLOCK", 40)
    sets = []
    for t in texts:
        w = _words(t, r"[^\x20\x09-\x0D]+")
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= hundredths * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = near_copies(docs, size, hundredths / 100).collect()
    assert len(rows) == len(texts)
    assert all((r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
               for r in rows)
    assert near_copies(empty).count() == 0
    if size == 5:
        assert {r.doc_id for r in drop_near_copies(docs).collect()} == set(group)


def test_near_copies_of_texts_with_one_id(spark):
    rng = random.Random(8)
    one, two, other = (_prose(rng, 80) for _ in range(3))
    rows = [(1, one), (2, two), (3, one + " end"), (3, two + " end"), (3, other), (4, other + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in near_copies(docs).collect()) == [
        (1, 1), (2, 2), (3, 1), (3, 2), (3, 3), (4, 3)]
    assert {tuple(r) for r in drop_near_copies(docs).collect()} == {rows[0], rows[1], rows[4]}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {
        *((i, 0) for i in range(61)), (99, 99), (100, 99)}


def test_suffix_array():
    rng = random.Random(2)
    for _ in range(300):
        s = [rng.randint(1, rng.choice([1, 2, 200])) for _ in range(rng.randint(0, 50))]
        assert suffix_array(np.array(s, np.int64)).tolist() == sorted(range(len(s)), key=lambda i: s[i:])


@pytest.mark.parametrize("hash_bytes", [passages.HASH_BYTES, 300])
def test_repeated_passages(docs, texts, empty, monkeypatch, hash_bytes):
    monkeypatch.setattr(passages, "HASH_BYTES", hash_bytes)
    rows = {r.doc_id: r for r in repeated_passages(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[j:j + 50] for j in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for j, window in enumerate(own):
            if window in seen:
                gone[j:j + 50] = True
        seen.update(own)
        left = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        assert tuple(rows[i])[1:] == (len(data), gone.sum(), spans, hashlib.sha256(left).hexdigest())
    assert repeated_passages(empty).count() == 0


def test_a_phrase_in_many_texts_is_spread(tmp_path):
    rng = random.Random(6)
    letters = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(60))
    path = str(tmp_path / "chunk.parquet")
    pq.write_table(pa.table({"id": list(range(300)), "text": [
        letters() + " all rights reserved by us " + letters() for _ in range(300)]}), path)
    hashes, several, sizes = passages._chunk_hashes(path)
    most = lambda spread: max(collections.Counter(passages._distinct_segments(path, hashes[several], spread)[1]).values())
    assert most(hashes[:0]) > 50
    assert most(hashes[several & (sizes > 1000)]) < 20


def test_quality_on_held_out_documents(spark, empty):
    rng = random.Random(5)
    good = lambda: _prose(rng, rng.randint(20, 90))
    bad = lambda: " ".join(w + "***" for w in good().split(" "))
    data = [(i, bad() if i % 5 == 0 else good(), int(i % 5 != 0)) for i in range(1500)]
    table = spark.createDataFrame(data, "doc_id long, text string, quality int")
    labels = table.select("doc_id", "quality")
    rows = scored_documents(table.drop("quality"), labels).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 250 and sum(r.predicted == r.quality for r in rows) > 0.97 * len(rows)
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in scored_documents(odd, labels).collect())
    assert scored_documents(empty, labels).count() == 0
    assert scored_documents(odd, labels.limit(0)).count() == 3


def test_archives(spark, tmp_path):
    pages = [(i, f"http://www.example.{'com' if i % 3 else 'org'}/p?q={i % 4} é", h) for i, h in enumerate(
        [None, "", "<p>é</p>", "<p>é</p>", "x" * 200_000, "\r\n\r\n", "<p>é</p>", "a"])] + [(9, None, "a"), (10, "http://[bad/", "b")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    first = {}
    for i, _, h in sorted(pages, key=lambda p: p[0]):
        first.setdefault(h or "", i)
    rows = archived_pages(table).collect()
    assert len(rows) == len(pages)
    for r in rows:
        html = next(h or "" for i, _, h in pages if i == r.page_id)
        owner = first[html]
        assert r.payload_bytes == len(html.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if owner == r.page_id else ("revisit", owner))
    from pyspark.sql import functions as F
    index = merge_runs(write_archives(table, str(tmp_path / "w"), F.lit("2026-01-02 03:04:05"))).orderBy("part").collect()
    keys = [(r.url_key, r.captured, r.page_id) for r in index]
    assert keys == sorted(keys) and len(keys) == len(pages)
    assert archived_pages(table.limit(0)).count() == 0


def test_loser_tree():
    rng = random.Random(4)
    for _ in range(100):
        runs = [sorted((rng.randint(0, 30),) for _ in range(rng.randint(0, 9))) for _ in range(rng.randint(0, 11))]
        assert list(LoserTree(iter(r) for r in runs)) == sorted(x for r in runs for x in r)
