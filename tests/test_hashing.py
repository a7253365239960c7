from pyspark.sql import functions as F

from blocksample.functions.hashing import pick_ids, python_hash, seeded_hash


def test_spark_and_python_hash_agree(spark):
    df = spark.createDataFrame([(1,), (42,), (9_000_000_000,)], "k long")
    got = [r[0] for r in df.select(seeded_hash(7, "block", "k")).orderBy("k").collect()]
    assert got == [python_hash(7, "block", k) for k in (1, 42, 9_000_000_000)]
    assert all(0 <= g < 2 ** 60 for g in got)


def test_null_key_is_refused(spark):
    df = spark.createDataFrame([(None,)], "k long")
    try:
        df.select(seeded_hash(1, "block", "k")).collect()
    except Exception as exc:
        assert "null row key" in str(exc)
    else:
        raise AssertionError("a null key must raise")


def test_optional_parts_only_when_present(spark):
    df = spark.createDataFrame([(5, 1), (5, 2)], "k long, occ long")
    h = df.select(seeded_hash(3, "block", "k", optional=[F.when(F.col("occ") > 1, F.col("occ"))]))
    first, second = [r[0] for r in h.collect()]
    assert first == python_hash(3, "block", 5)
    assert second == python_hash(3, "block", 5, 2)


def test_pick_ids_every_block_eligible_and_reproducible():
    assert pick_ids(10, 4, 42) == pick_ids(10, 4, 42)
    assert len(set(pick_ids(10, 4, 42))) == 4
    assert sorted(pick_ids(4, 4, 1)) == [0, 1, 2, 3]
    firsts = {pick_ids(5, 1, s)[0] for s in range(200)}
    assert firsts == {0, 1, 2, 3, 4}


def test_pick_more_than_k_is_an_error():
    try:
        pick_ids(4, 5, 1)
    except ValueError:
        pass
    else:
        raise AssertionError("n > K must fail")
