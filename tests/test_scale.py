"""Tests for scalability on large clusters: shuffle counts, scan pruning and data skew handling."""

from random import Random
from statistics import median, median_low

import pytest
from pyspark.sql import functions as F

from cardsieve.operators import history
from cardsieve.operators.labels import get_fraud_customer_histories, with_fraud_labels
from cardsieve.operators.links import relabel_nodes
from cardsieve.operators.medians import compute_group_medians
from cardsieve.operators.merges import deduplicate_staged
from cardsieve.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    first_per_key,
    fits_broadcast,
    hot_keys,
    lookup_join,
    repartition_if_few_splits,
)
from cardsieve.operators.slices import SLICE_COLUMN, partition_by_range
from cardsieve.plans.loads import upsert_batches
from cardsieve.queries import cleaning, learning, reports, scoring
from cardsieve.sources.layout import Layout
from cardsieve.sources.scratch import stage
from cardsieve.sources.warehouse import Warehouse
from tests.support.plans import get_physical_plan, count_shuffles
from tests.support.tables import (
    collect_by_key,
    make_fact_record,
    make_fact_df,
    session_settings,
    make_staged_records,
    table,
)

FULL_PLAN_SETTINGS = {"spark.sql.maxMetadataStringLength": "1000"}
NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES_SETTING: "0",
}
NO_BROADCASTS_OR_AQE = NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}


def test_all_signals_share_one_shuffle_and_use_no_python_udfs(spark, sample_dir):
    scores_df = scoring.risk_scores(spark, sample_dir)
    assert count_shuffles(scores_df) == 1
    assert "Python" not in get_physical_plan(scores_df)


@pytest.mark.parametrize(
    "query",
    [
        reports.location_signal_comparison,
        reports.daily_risk_trend,
        learning.greedy_rule_selection,
        learning.learned_signal_weights,
        reports.signal_combination_rates,
        reports.signal_reliability,
        reports.threshold_sweep,
        scoring.approx_flagged_customers,
        scoring.customer_risk_profiles,
        learning.learned_anomaly_scores,
        scoring.risk_scores,
    ],
)
def test_scoring_partition_count_scales_with_row_count(
    spark, sample_dir, monkeypatch, query
):
    partition_sizes = []
    original_by_windows = history._by_windows

    def record_sizes_and_abort(*args):
        by_partition = original_by_windows(*args).groupBy(F.spark_partition_id())
        partition_sizes.extend(
            size for _, size in by_partition.agg(F.count("median_cents")).collect()
        )
        raise InterruptedError

    monkeypatch.setattr(history, "_by_windows", record_sizes_and_abort)
    monkeypatch.setattr(history, "ROWS_PER_TASK", 100)
    settings = {HOT_KEY_ROWS_SETTING: "500", "spark.sql.shuffle.partitions": "2"}
    with session_settings(spark, settings), pytest.raises(InterruptedError):
        query(spark, sample_dir)
    assert len(partition_sizes) > 8 and max(partition_sizes) < sum(partition_sizes) / 3


def test_report_prunes_columns_and_pushes_down_fraud_filter(spark, sample_dir):
    with session_settings(spark, FULL_PLAN_SETTINGS):
        plan = get_physical_plan(reports.fraud_rate_by_channel(spark, sample_dir))
    assert (
        "ReadSchema: struct<transaction_id:string,channel_id:string,amount:decimal(12,2)>"
        in plan
    )
    assert "EqualTo(is_fraud,true)" in plan


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1000", True), ("10", False)])
def test_confirmed_labels_are_broadcast_only_within_size_limit(
    spark, limit, is_broadcast
):
    labels_df = table(
        spark,
        "fraud_labels",
        [{"transaction_id": f"T{i}", "is_fraud": i == 0} for i in range(100)],
    )
    with session_settings(spark, NO_BROADCASTS | {BROADCAST_BYTES_SETTING: limit}):
        plan = get_physical_plan(
            with_fraud_labels(make_fact_df(spark, make_fact_record("T0")), labels_df)
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_fraud_histories_exclude_customers_without_fraud(spark, either_plan):
    customers = {
        "fraud": "C1",
        "history": "C1",
        "bystander": "C2",
        "nameless fraud": None,
        "nameless": None,
    }
    fact_df = make_fact_df(
        spark,
        *(
            make_fact_record(txn_id, customer_id=customer)
            for txn_id, customer in customers.items()
        ),
    )
    labels_df = table(
        spark,
        "fraud_labels",
        [
            {"transaction_id": txn_id, "is_fraud": "fraud" in txn_id}
            for txn_id in customers
        ],
    )
    assert set(
        collect_by_key(
            get_fraud_customer_histories(fact_df, labels_df), "transaction_id"
        )
    ) == {"fraud", "history", "nameless fraud"}


def test_upsert_shuffles_staged_rows_once_without_shuffling_stored_fact(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path)).replace(
        {"wh_fact": make_fact_df(spark, make_fact_record("T0"))}
    )
    staged_df = stage(
        table(
            spark,
            "staged_fact",
            make_staged_records([make_fact_record(f"T{i}") for i in range(50)]),
        ),
        "staged",
    )
    plans, original_write = [], Layout.write

    def record_plan_and_write(layout, df, path):
        plans.append(get_physical_plan(df))
        original_write(layout, df, path)

    monkeypatch.setattr(Layout, "write", record_plan_and_write)
    with session_settings(spark, NO_BROADCASTS):
        assert upsert_batches(warehouse, staged_df).count() == 50
    assert "".join(plans).count("Exchange hashpartitioning") == 1
    assert (
        "WindowGroupLimit"
        in get_physical_plan(deduplicate_staged(staged_df)).partition("Exchange")[2]
    )


def test_daily_extract_uses_partition_pruning(spark, sample_dir):
    with session_settings(spark, FULL_PLAN_SETTINGS):
        plan = get_physical_plan(cleaning.extract_daily_export(spark, sample_dir))
    assert "DataFilters: []" in plan
    assert "PartitionFilters: [isnotnull(dt" in plan


def test_key_is_hot_only_if_large_enough_to_cause_straggler_task(spark):
    id_col = F.col("id")
    key = (
        F.when(id_col % 3 == 0, "a third")
        .when(id_col % 3 == 1, None)
        .when(id_col % 300 == 2, "a few thousand")
        .otherwise(id_col.cast("string"))
    )
    df = spark.range(1_500_000).withColumn("key", key)
    _, hot_df = hot_keys(df, "key").split(df, "key", salt="id")
    assert hot_df.groupBy("key").count().collect() == [("a third", 500_000)]


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_split_handles_any_number_of_hot_keys(spark, settings):
    df = spark.range(50_000).withColumn("key", F.col("id") % 25_000)
    with session_settings(
        spark,
        settings | {HOT_KEY_ROWS_SETTING: "0", "spark.sql.shuffle.partitions": "2"},
    ):
        regular_df, hot_df = hot_keys(df, "key").split(df, "key", salt="id")
        assert (regular_df.count(), hot_df.count()) == (0, 50_000)


@pytest.mark.parametrize("hub", ["m1", "m2077", "mMER9"])
def test_edge_partitions_stay_balanced_after_relabeling_neighbors_to_hub(spark, hub):
    edges_df = spark.range(200_000).select(
        F.concat(F.lit("c"), "id").alias("a"), F.lit(hub).alias("b")
    )
    edges_df, mapping_df = stage(edges_df, "edges"), stage(
        edges_df.union(edges_df.select("b", "b").limit(1)), "moves"
    )
    with session_settings(
        spark, NO_BROADCASTS_OR_AQE | {"spark.sql.shuffle.partitions": "32"}
    ):
        by_partition = relabel_nodes(edges_df, mapping_df, "a", "b").groupBy(
            F.spark_partition_id()
        )
        partition_sizes = [
            size
            for _, size in by_partition.agg(
                F.count_if(F.col("a") == F.col("b"))
            ).collect()
        ]
    assert (len(partition_sizes), sum(partition_sizes)) == (32, 200_000)
    assert max(partition_sizes) < 3 * median(partition_sizes)


def test_shuffled_lookup_join_distributes_hot_and_null_keys_across_partitions(spark):
    id_col = F.col("id")
    df = spark.range(300_000).withColumn(
        "key", F.when(id_col % 3 == 0, 2).when(id_col % 3 == 2, id_col)
    )
    lookup_df = spark.range(300_000).select(
        id_col.alias("key"), (2 * id_col).alias("double")
    )
    with session_settings(spark, NO_BROADCASTS_OR_AQE):
        by_partition = lookup_join(df, lookup_df, "key", salt="id").groupBy(
            F.spark_partition_id()
        )
        partition_sizes = [
            size
            for _, size in by_partition.agg(
                F.count_if(F.col("double").eqNullSafe(2 * F.col("key")))
            ).collect()
        ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 300_000 / 6


def test_range_partitions_are_small_and_contiguous_with_constant_leading_column(
    spark, monkeypatch
):
    monkeypatch.setattr("cardsieve.operators.slices.ROWS_PER_SLICE", 1000)
    df = spark.range(20_000).withColumn("account", F.lit("same"))
    partitioned_df = partition_by_range(
        df, ["account", "id"], preceding=(F.max, F.col("id"))
    )
    ranges_df = partitioned_df.groupBy(SLICE_COLUMN, "preceding").agg(
        F.min("id"), F.max("id"), F.count("*")
    )
    assert count_shuffles(ranges_df) == 1
    assert ranges_df.count() == 20
    for _, preceding, min_id, max_id, size in ranges_df.collect():
        assert size == max_id - min_id + 1 < 2000
        assert preceding == (min_id - 1 if min_id else None)


def test_first_per_key_deduplicates_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("key", F.col("id") % 2)
    pre_shuffle_plan = get_physical_plan(first_per_key(df, ["key"], ["id"])).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_fits_broadcast_checks_size_in_bytes(spark):
    wide_df = spark.range(10).select(F.repeat(F.lit("x"), 1000).alias("text"))
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "5000"}):
        assert fits_broadcast(wide_df.limit(2))
        assert not fits_broadcast(wide_df)


def test_fits_broadcast_uses_uncompressed_size(spark):
    notes_df = stage(
        spark.range(20_000, numPartitions=1).withColumn(
            "note", F.repeat(F.lit("x"), 5000)
        ),
        "notes",
    )
    assert not fits_broadcast(notes_df)
    assert fits_broadcast(notes_df.select("id"))


def test_fits_broadcast_rejects_large_files_without_scanning(spark):
    unreadable_df = stage(spark.range(10_000), "numbers").withColumn(
        "id", F.raise_error("read").cast("long")
    )
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert not fits_broadcast(unreadable_df)


def test_table_with_enough_splits_is_not_repartitioned(spark):
    df = spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism)
    assert count_shuffles(repartition_if_few_splits(df, "id")) == 0


def test_bucketed_medians_are_exact(spark, either_plan):
    rng = Random(3)
    groups = {
        "one": [7],
        "two bands": [3, 4],
        "around zero": [-1, 0, 0, 1, -2, 5],
        "far apart": [-(10**12), 10**12 - 1],
        "all equal": [25] * 50,
        "many": [rng.randrange(-500, 100_000) for _ in range(2000)],
    }
    records = [
        (key, cents) for key, values in groups.items() for cents in [None, *values]
    ]
    df = spark.createDataFrame(
        [*records, ("no amounts", None), (None, 1)], "key string, cents long"
    )
    for approximate, median_fn in ((False, median), (True, median_low)):
        medians_df = compute_group_medians(
            df, "key", hot_keys(df, "key"), salt="cents", approximate=approximate
        )
        assert dict(medians_df.collect()) == {
            key: median_fn(values) for key, values in groups.items()
        } | {"no amounts": None}
