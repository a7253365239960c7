"""Whole data against one block: do models trained on a random-sample block
score like models trained on everything?

Usable records (label present, exactly 28 non-null, non-NaN features) are
split by a seeded hash of their key into about 90% train and 10% test, so
copies of a record stay on one side.  The training side is split into K
random blocks and one block is chosen uniformly; the block therefore holds
no test row.  Every comparison scores on the same test side.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import block_order, pick_ids
from ..operators import features as feat
from ..operators import models as M
from ..operators.batches import BATCH_ID, batch_ranks
from ..operators.blocks import BLOCK_ID, assign_blocks
from ..operators.joins import join_small
from ..operators.sampling import is_test
from ..sources.blockstore import read_blocks, read_meta
from ..sources.tables import read_table
from .labelled import cover_rows
from .records import KEY, SEED, records

K_RECORDS = 100


def record_sides(spark: SparkSession, data_dir: str, k: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """(training rows with block_id, test rows) of usable records."""
    rows = records(spark, data_dir).where(feat.usable()).select("rec_id", "label", "features")
    test = rows.where(is_test(KEY, seed))
    train = assign_blocks(rows.where(~is_test(KEY, seed)), k, seed, KEY, copies_share_key=True)
    return train, test


def _compare(spark, train, test, k, pick_seed, algorithms, seed):
    # The block is cut from the training rows as they are kept for fitting, so
    # rows are numbered and dealt to blocks once.
    whole = M.to_ml(train, keep=(BLOCK_ID,))
    block = whole.where(F.col(BLOCK_ID) == pick_ids(k, 1, pick_seed)[0])
    scores = M.compare_whole_vs_block(whole, block, M.to_ml(test), algorithms, seed)
    return M.scores_frame(spark, scores)


def compare_on_records(spark, data_dir, algorithms, k: int = K_RECORDS, seed: int = SEED,
                       pick_seed: int = SEED) -> DataFrame:
    train, test = record_sides(spark, data_dir, k, seed)
    return _compare(spark, train, test, k, pick_seed, algorithms, seed)


def compare_tree_whole_vs_block(spark, data_dir, k: int = K_RECORDS, seed: int = SEED) -> DataFrame:
    """Decision tree: whole training side against one block."""
    return compare_on_records(spark, data_dir, ["decision_tree"], k, seed)


def compare_forest_whole_vs_block(spark, data_dir, k: int = K_RECORDS, seed: int = SEED) -> DataFrame:
    """Random forest: whole training side against one block."""
    return compare_on_records(spark, data_dir, ["random_forest"], k, seed)


def compare_logistic_whole_vs_block(spark, data_dir, k: int = K_RECORDS, seed: int = SEED) -> DataFrame:
    """Logistic regression: whole training side against one block."""
    return compare_on_records(spark, data_dir, ["logistic_regression"], k, seed)


def compare_all_models_whole_vs_block(spark, data_dir, k: int = K_RECORDS,
                                      seed: int = SEED) -> DataFrame:
    """All three algorithms on one shared split and block."""
    return compare_on_records(spark, data_dir, list(M.ALGORITHMS), k, seed)


def predict_with_block_model(spark, data_dir, k: int = K_RECORDS, seed: int = SEED,
                             pick_seed: int = SEED) -> DataFrame:
    """Predicted label of every test row from a tree trained on one block."""
    train, test = record_sides(spark, data_dir, k, seed)
    block = M.to_ml(train.where(F.col(BLOCK_ID) == pick_ids(k, 1, pick_seed)[0]))
    model = M.estimator("decision_tree", seed).fit(block)
    return model.transform(M.to_ml(test, keep=("rec_id",))).select(
        "rec_id", "label", F.col("prediction").cast("double").alias("prediction"))


def train_on_stored_block(spark: SparkSession, table: DataFrame, root: str, seed: int = SEED,
                          pick_seed: int = SEED) -> DataFrame:
    """The three classifiers, trained on one random block of an existing
    block set and scored on the held-out records of the whole ``table``.

    Only the picked block of the set is read.  A record's key decides its
    side, so the block's held-out records take no part in training.
    """
    k = int(read_meta(spark, root)["k"])
    block_id = pick_ids(k, 1, pick_seed)[0]
    block = feat.as_arrays(read_blocks(spark, root, [block_id]))
    train, n_train = M.materialise(M.to_ml(block.where(feat.usable() & ~is_test(KEY, seed))))
    test, n_test = M.materialise(M.to_ml(feat.as_arrays(table).where(feat.usable() & is_test(KEY, seed))))
    try:
        scores = [M.fit_and_score(a, "block", train, n_train, test, n_test, seed) for a in M.ALGORITHMS]
    finally:
        train.unpersist()
        test.unpersist()
    return M.scores_frame(spark, scores).select(
        "algorithm", F.lit(block_id).alias(BLOCK_ID), "n_train", "n_test", "fit_seconds", "accuracy")


def block_model_accuracy_spread(spark, data_dir, k: int = K_RECORDS, m: int = 10,
                                seed: int = SEED, pick_seed: int = SEED) -> DataFrame:
    """Test accuracy of trees trained on each of m random blocks, and on the
    whole training side (block_id null)."""
    train, test = record_sides(spark, data_dir, k, seed)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    test_ml, n_test = M.materialise(M.to_ml(test))
    rows = []
    try:
        for b in [None] + pick_ids(k, m, pick_seed):
            part = train if b is None else train.where(F.col(BLOCK_ID) == b)
            part_ml, n = M.materialise(M.to_ml(part))
            s = M.fit_and_score("decision_tree", "whole" if b is None else "block",
                                part_ml, n, test_ml, n_test, seed)
            part_ml.unpersist()
            rows.append((b, n, s.accuracy))
    finally:
        train.unpersist()
        test_ml.unpersist()
    return spark.createDataFrame(rows, "block_id int, n_train bigint, accuracy double")


def blocks_needed_for_accuracy(spark, data_dir, k: int = K_RECORDS, target: float = 0.01,
                               seed: int = SEED, pick_seed: int = SEED) -> DataFrame:
    """Train on 1, 2, 4, ... random blocks until the tree's accuracy comes
    within ``target`` of the whole-data tree's."""
    train, test = record_sides(spark, data_dir, k, seed)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    test_ml, n_test = M.materialise(M.to_ml(test))
    order = block_order(k, pick_seed)
    rows = []
    try:
        whole_ml, n_whole = M.materialise(M.to_ml(train))
        whole = M.fit_and_score("decision_tree", "whole", whole_ml, n_whole, test_ml, n_test, seed)
        whole_ml.unpersist()
        step, n_blocks = 1, 1
        while True:
            n_blocks = min(2 ** (step - 1), k)
            part_ml, n = M.materialise(M.to_ml(train.where(F.col(BLOCK_ID).isin(order[:n_blocks]))))
            s = M.fit_and_score("decision_tree", "block", part_ml, n, test_ml, n_test, seed)
            part_ml.unpersist()
            rows.append((step, n_blocks, n, s.accuracy, whole.accuracy))
            done = (s.accuracy is not None and whole.accuracy is not None
                    and s.accuracy >= whole.accuracy - target)
            if done or n_blocks >= k:
                break
            step += 1
    finally:
        train.unpersist()
        test_ml.unpersist()
    return spark.createDataFrame(
        rows, "step int, n_blocks int, n_train bigint, accuracy double, whole_accuracy double")


def tune_tree_on_block(spark, data_dir, k: int = K_RECORDS, seed: int = SEED, pick_seed: int = SEED,
                       depths: tuple[int, ...] = (2, 4, 6, 8, 10)) -> DataFrame:
    """Choose a tree's depth by learning on one random block and checking on
    another, then train once on the whole training side with that depth."""
    train, test = record_sides(spark, data_dir, k, seed)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    learn_id, check_id = block_order(k, pick_seed)[:2]
    learn = train.where(F.col(BLOCK_ID) == learn_id)
    check = train.where(F.col(BLOCK_ID) == check_id).join(learn.select(*KEY).distinct(), KEY, "left_anti")
    learn, n_learn = M.materialise(M.to_ml(learn))
    check, n_check = M.materialise(M.to_ml(check))

    def accuracy(depth, rows, scored):
        tree = M.estimator("decision_tree", seed).setMaxDepth(depth).fit(rows)
        return tree.transform(scored).agg(M.accuracy_col()).first()[0]

    try:
        found = {d: accuracy(d, learn, check) if n_learn and n_check else None for d in depths}
        best = min(depths, key=lambda d: (-(found[d] or 0.0), d))
        whole = M.to_ml(train)
        final = accuracy(best, whole, M.to_ml(test)) if whole.limit(1).count() else None
    finally:
        for df in (train, learn, check):
            df.unpersist()
    return spark.createDataFrame([(d, found[d], d == best, final if d == best else None) for d in depths],
                                 "max_depth int, block_accuracy double, chosen boolean, test_accuracy double")


def _majority(votes: list[str]):
    """The most frequent of the non-null columns; ties go to the smaller value."""
    cast = F.array_compact(F.array(*votes))
    counted = F.transform(F.array_distinct(cast), lambda v: F.struct(
        F.size(F.filter(cast, lambda x: x == v)).alias("n"), (-v).alias("minus")))
    return -F.array_max(counted)["minus"]


def compare_block_ensemble(spark, data_dir, k: int = K_RECORDS, m: int = 10, seed: int = SEED,
                           pick_seed: int = SEED) -> DataFrame:
    """Accuracy of the majority vote of trees trained on separate blocks, as
    blocks are added, beside each tree alone and one tree trained on all."""
    train, test = record_sides(spark, data_dir, k, seed)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    voted, sizes = M.to_ml(test), []
    order = block_order(k, pick_seed)[:m]
    try:
        for step, block_id in enumerate([None, *order]):
            rows = M.to_ml(train if block_id is None else train.where(F.col(BLOCK_ID) == block_id))
            sizes.append(rows.count())
            if sizes[-1]:
                tree = (M.estimator("decision_tree", seed).setPredictionCol(f"vote_{step}")
                        .setRawPredictionCol("").setProbabilityCol(""))
                voted = tree.fit(rows).transform(voted)
            else:
                voted = voted.withColumn(f"vote_{step}", F.lit(None).cast("double"))
    finally:
        train.unpersist()

    def share(prediction):
        return F.avg((prediction == F.col("label")).cast("double"))

    # Votes become plain columns before they are compared.
    steps = range(1, len(order) + 1)
    result = voted.agg(share(F.col("vote_0")), *[share(F.col(f"vote_{s}")) for s in steps],
                       *[share(_majority([f"vote_{i}" for i in range(1, s + 1)])) for s in steps]).first()
    return spark.createDataFrame(
        [(s, order[s - 1], sizes[s], result[s], result[len(order) + s], result[0]) for s in steps],
        "step int, block_id int, n_train bigint, tree_accuracy double, vote_accuracy double, whole_accuracy double")


STAGES = 10


def accuracy_over_time_whole_vs_block(spark, data_dir, k: int = K_RECORDS, seed: int = SEED,
                                      pick_seed: int = SEED) -> DataFrame:
    """Cut the batches into ten stages; test each stage with trees trained on
    the stages before it, on all of their rows and on those of one block."""
    df = records(spark, data_dir).select(*KEY, "batch_file", "label", "features")
    ranks = batch_ranks(df)
    n_batches = ranks.count()
    stage = F.floor(F.col(BATCH_ID) * STAGES / max(1, n_batches)).cast("int")
    rows = join_small(df.where(feat.usable()), ranks.select("batch_file", stage.alias("stage")), "batch_file")
    rows = M.to_ml(assign_blocks(rows, k, seed, KEY, copies_share_key=True), keep=("stage", BLOCK_ID))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    in_block = F.col(BLOCK_ID) == pick_ids(k, 1, pick_seed)[0]
    out = []
    try:
        sizes = {r["stage"]: (r["n"], r["n_block"]) for r in rows.groupBy("stage").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(in_block).alias("n_block")).collect()}
        for now in sorted(s for s in sizes if s > 0):
            for i, (scope, part) in enumerate((("whole", F.lit(True)), ("block", in_block))):
                n_train = sum(n[i] for s, n in sizes.items() if s < now)
                score = M.fit_and_score("decision_tree", scope, rows.where((F.col("stage") < now) & part), n_train,
                                        rows.where(F.col("stage") == now), sizes[now][0], seed)
                out.append((now, scope, n_train, sizes[now][0], score.accuracy))
    finally:
        rows.unpersist()
    return spark.createDataFrame(out, "stage int, scope string, n_train bigint, n_test bigint, accuracy double")


# -- terrain classes --------------------------------------------------------------

COVER_KEY = ["src_file", "line_no"]


def compare_models_on_cover(spark, data_dir, k: int = 12, seed: int = SEED,
                            pick_seed: int = SEED) -> DataFrame:
    """The three classifiers on terrain lines (classes 1-7), whole against
    one of 12 blocks."""
    rows = cover_rows(spark, data_dir).where(
        F.col("label").isin([float(c) for c in range(1, 8)]))
    test = rows.where(is_test(COVER_KEY, seed))
    train = assign_blocks(rows.where(~is_test(COVER_KEY, seed)), k, seed, COVER_KEY,
                          unique_key=True)
    return _compare(spark, train, test, k, pick_seed, list(M.ALGORITHMS), seed)


# -- order lines --------------------------------------------------------------------

# A line is high-revenue when its discounted price exceeds this amount.
REVENUE_THRESHOLD = 50000.0
LINEITEM_FEATURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def lineitem_revenue_classifier_compare(spark, data_dir, k: int = 8, seed: int = SEED,
                                        pick_seed: int = SEED) -> DataFrame:
    """Logistic regression for a derived high-revenue label, trained on all
    order lines and on one block; split by order so an order's lines stay
    on one side.  A line without a price or discount is not high-revenue;
    missing features take the mean of the training side."""
    present = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in LINEITEM_FEATURES}
    lines = read_table(spark, data_dir, "lineitem").withColumns(present)
    means = lines.where(~is_test(["l_orderkey"], seed)).agg(
        *[F.coalesce(F.avg(c), F.lit(0.0)) for c in LINEITEM_FEATURES]).first()
    label = (F.col("l_extendedprice") * (1 - F.col("l_discount")) > REVENUE_THRESHOLD)
    rows = lines.select(
        "l_orderkey", "l_partkey", "l_suppkey", "l_linenumber",
        F.coalesce(label.cast("double"), F.lit(0.0)).alias("label"),
        F.array(*[F.coalesce(F.col(c), F.lit(m)) for c, m in zip(LINEITEM_FEATURES, means)]).alias("features"))
    test = rows.where(is_test(["l_orderkey"], seed))
    # Only the order key is always present: a line is the order key plus its
    # occurrence among the order's lines, numbered in content order.
    train = assign_blocks(rows.where(~is_test(["l_orderkey"], seed)), k, seed, ["l_orderkey"],
                          copies_share_key=False)
    return _compare(spark, train, test, k, pick_seed, ["logistic_regression"], seed)
