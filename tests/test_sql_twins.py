"""Each job with an SQL file stating its result returns what the SQL returns."""

import math
import os

import duckdb
import pytest

from blocksample.plans import (baskets, blocksets, events, labelled, records, terrain,
                               textblocks)
from blocksample.plans.sql import load_sql

CASES = [
    (events.events_value_block_histograms, "event_value_histograms_in_four_of_eight_blocks"),
    (records.assign_record_blocks, "record_blocks_k10"),
    (records.tag_record_batches, "record_batch_ranks"),
    (records.record_block_summary, "rows_and_batches_per_block_k10"),
    (records.record_batch_block_balance, "rows_per_batch_and_block_k10"),
    (records.batch_summary, "batch_file_descriptions"),
    (records.extract_record_feature, "first_feature_of_every_record"),
    (records.invalid_records, "unusable_records_with_first_problem"),
    (records.validate_records, "unusable_records_with_first_problem"),
    (records.block_label_balance, "signal_share_per_block_k10"),
    (records.block_feature_summary, "feature_stats_per_block_k10"),
    (records.block_whole_cdf_gap, "first_feature_cdf_gap_per_block_k10"),
    (records.sample_record_blocks, "rows_of_four_random_blocks_k10"),
    (records.sample_one_record_block, "rows_of_one_random_block_k10"),
    (records.split_records, "record_sides_of_split"),
    (records.estimate_feature_means, "feature_means_from_one_block_k100"),
    (records.estimate_label_rate, "signal_share_from_one_block_k100"),
    (records.estimate_row_counts, "row_counts_from_one_block_k100"),
    (blocksets.build_ordered_blocks_job, "ordered_block_set_rows"),
    (blocksets.read_chosen_blocks, "ordered_block_set_rows_of_blocks_0_and_3"),
    (blocksets.rebalance_files, "records_unchanged"),
    (blocksets.reblock_with_new_k, "records_in_seven_blocks_seed7"),
    (blocksets.append_batches_to_blocks, "records_in_batch_count_blocks"),
    (blocksets.compact_blocks, "records_in_batch_count_blocks"),
    (labelled.ingest_collision_csv, "valid_collision_csv_lines_labelled"),
    (labelled.ingest_cover_lines, "valid_terrain_lines_labelled"),
    (terrain.label_distribution, "terrain_class_counts"),
    (terrain.whole_feature_histogram, "terrain_elevation_histogram"),
    (terrain.block_feature_histograms, "terrain_elevation_histograms_in_four_of_twelve_blocks"),
    (terrain.estimate_histogram_from_blocks, "terrain_elevation_histogram_scaled_from_four_blocks"),
    (textblocks.build_random_blocks, "text_lines_in_eight_blocks"),
    (baskets.parse_basket_lines, "basket_lines_parsed"),
    (baskets.itemset_support, "candidate_support_over_baskets"),
    (baskets.itemset_containment, "candidate_sets_matched_with_baskets"),
    (baskets.block_itemset_support, "candidate_support_per_basket_block_k10"),
    (baskets.estimate_itemset_support_from_block, "candidate_support_scaled_from_one_basket_block_k10"),
    (baskets.order_part_baskets_support, "order_part_basket_support"),
    (records.block_representativeness, "feature_distance_per_block_k10"),
    (records.block_joint_distance, "joint_distance_per_block_k10"),
    (records.block_ensemble_mean, "first_feature_mean_from_growing_block_ensembles"),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    for f in os.listdir(small):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{small}/{f}')")
    return con


ODD_CASES = [c for c in CASES if c[0] in (
    events.events_value_block_histograms, records.assign_record_blocks, records.record_block_summary,
    records.batch_summary, records.invalid_records, records.block_feature_summary,
    records.block_whole_cdf_gap, blocksets.build_ordered_blocks_job, labelled.ingest_cover_lines,
    baskets.parse_basket_lines, baskets.itemset_support)]


@pytest.fixture(scope="module")
def odd_duck(data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    con = duckdb.connect()
    for f in os.listdir(odd):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{odd}/{f}')")
    return con, odd


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=["odd-" + c[1] for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_duck, job, sql):
    con, odd = odd_duck
    df = job(spark, odd)
    expected = con.execute(load_sql(sql))
    assert _rows([tuple(r) for r in df.collect()]) == _rows(expected.fetchall())
