"""Totals of a corpus that changes in batches equal a fresh count at any point."""

import os
import random

import duckdb
import pytest

from blocksample.llm import changing_corpus, token_totals
from blocksample.llm.changing_corpus import TOTALS_SQL, apply_changes, changed_corpus_totals

SCHEMA = "doc_id long, version long, op string, source string, lang string, text string"


def _rows(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def _fresh(rows):
    """Totals counted from scratch; splitting at white space is Unicode's, but for four control characters."""
    newest = {}
    for row in rows:
        if row[0] not in newest or row[1] > newest[row[0]][1]:
            newest[row[0]] = row
    totals = {}
    for _, _, op, source, lang, text in newest.values():
        if op != "delete":
            text = text or ""
            for name, n in (("bytes", len(text.encode())), ("characters", len(text)), ("words", len(text.split()))):
                documents, tokens = totals.get((source, lang, name), (0, 0))
                totals[source, lang, name] = documents + 1, tokens + n
    return _rows((*key, *value) for key, value in totals.items())


def _stored(spark, store):
    return _rows(token_totals.read_totals(spark, store).select("source", "lang", "tokenizer", "documents", "tokens").collect())


# Made-up changes: revisions, moves, deletes, a return, odd white space, nulls and a null id.
CHANGES = [
    (1, 1, "insert", "web", "en", "one two"), (1, 2, "revise", "Web", "en", "one　two three"), (1, 3, "delete", None, None, None),
    (1, 4, "insert", "web", None, "back"), (2, 1, "insert", None, "en", None), (2, 2, "revise", "web", "en", " \U0001f600 é "),
    (3, 2, "revise", "web", "de", ""), (3, 1, "insert", "web", "en", "late"), (None, 1, "insert", "web", "en", "no id"),
    (None, 2, "delete", None, None, None), (4, 1, "insert", "web", "en", "stays")]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_gives_a_fresh_count_after_each_batch(spark, tmp_path, seed):
    rng, store, seen = random.Random(seed), str(tmp_path / "store"), []
    changes = [*CHANGES, *CHANGES[:3]]
    rng.shuffle(changes)
    for i, batch in enumerate((changes[:5], changes[5:6], changes[6:])):
        seen += batch
        assert apply_changes(spark.createDataFrame(batch, SCHEMA), store, f"batch {i}/é")
        assert _stored(spark, store) == _fresh(seen)
    assert token_totals.is_committed(spark, store, "batch 0/é") and not token_totals.is_committed(spark, store, "batch 0")
    assert not apply_changes(spark.createDataFrame(changes[:5], SCHEMA), store, "batch 0/é")
    assert apply_changes(spark.createDataFrame(changes[:5], SCHEMA), store, "delivered again under another name")
    assert _stored(spark, store) == _fresh(CHANGES)


def test_a_crash_before_the_commit_loses_nothing(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    apply_changes(spark.createDataFrame(CHANGES[:1], SCHEMA), store, "a")

    def crash(*_):
        raise OSError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(token_totals, "_publish", crash)
        with pytest.raises(OSError):
            apply_changes(spark.createDataFrame(CHANGES[1:], SCHEMA), store, "b")
    assert _stored(spark, store) == _fresh(CHANGES[:1])
    assert apply_changes(spark.createDataFrame(CHANGES[1:], SCHEMA), store, "b")
    assert _stored(spark, store) == _fresh(CHANGES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_totals_match_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW document_changes AS SELECT * FROM read_parquet('{path}/document_changes.parquet')")
    assert _rows(changed_corpus_totals(spark, path).collect()) == _rows(con.execute(TOTALS_SQL).fetchall())


def test_no_changes(spark, tmp_path):
    spark.createDataFrame([], SCHEMA + ", batch_file string").write.parquet(str(tmp_path / "document_changes.parquet"))
    assert changed_corpus_totals(spark, str(tmp_path)).count() == 0
    assert changing_corpus.TOKENIZERS == ["bytes", "characters", "words"]


def test_many_batches_take_no_more_jobs_than_few(spark, tmp_path):
    jobs = []
    for n in (2, 8):
        rows = [(*change, f"batch {i % n}") for i, change in enumerate(CHANGES)]
        data = str(tmp_path / str(n))
        spark.createDataFrame(rows, SCHEMA + ", batch_file string").coalesce(1).write.parquet(f"{data}/document_changes.parquet")
        spark.sparkContext.setJobGroup(data, "totals")
        totals = changed_corpus_totals(spark, data, f"{data}/store")
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(data)))
        assert _rows(totals.collect()) == _fresh(CHANGES)
    assert jobs[1] == jobs[0]


def test_a_crash_between_two_commits_keeps_the_first_batch(spark, tmp_path, monkeypatch):
    store, publish = str(tmp_path / "store"), token_totals._publish
    rows = spark.createDataFrame([(*c, "a" if i < 5 else "b") for i, c in enumerate(CHANGES)], SCHEMA + ", batch_file string")

    def crash(spark, store, batch, attempt):
        if batch == "b":
            raise OSError("lost")
        return publish(spark, store, batch, attempt)

    with monkeypatch.context() as patch:
        patch.setattr(token_totals, "_publish", crash)
        with pytest.raises(OSError):
            changing_corpus.apply_batches(rows, store, ["a", "b"])
    assert _stored(spark, store) == _fresh(CHANGES[:5])
    assert changing_corpus.apply_batches(rows, store, ["a", "b"]) == ["b"]
    assert _stored(spark, store) == _fresh(CHANGES)
