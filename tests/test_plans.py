"""Physical plans: filters reach the scan, zones are broadcast, analytics stay in the JVM."""

from __future__ import annotations

from fareway.plans import analytics, demand, quality


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_to_parquet(spark, small):
    text = plan_text(analytics.top_pickup_zone_revenue(spark, small))
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), GreaterThanOrEqual(lpep_pickup_datetime" in text
    assert "BroadcastHashJoin" in text
    assert "TakeOrderedAndProject" in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(analytics.short_trip_count(spark, small))
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,trip_distance:double>" in text


def test_two_role_join_broadcasts_both_sides(spark, small):
    text = plan_text(analytics.top_tip_dropoff_zone(spark, small))
    assert text.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text


def test_no_python_in_analytic_plans(spark, small):
    for job in (analytics.daily_pickup_zone_revenue, demand.zone_pair_trip_counts,
                quality.fingerprint_collisions, quality.merge_outcome_by_file):
        text = plan_text(job(spark, small))
        assert "Python" not in text and "ArrowEval" not in text


def test_file_positions_shuffle_only_split_counts(spark, scratch):
    from fareway.sources.csv import read_name_bound
    from fareway.schemas import YELLOW
    from tests.helpers import write_csv, yellow_row

    path = write_csv(f"{scratch}/yellow_tripdata_2021-01.csv", YELLOW.names, [yellow_row()] * 10, compress=False)
    alone = plan_text(read_name_bound(spark, path, with_position=True))
    assert alone.count("FileScan csv") == 1 and "Exchange" not in alone and "Join" not in alone
    second = write_csv(f"{scratch}/yellow_tripdata_2021-02.csv", YELLOW.names, [yellow_row()] * 10, compress=False)
    text = plan_text(read_name_bound(spark, [path, second], with_position=True))
    assert "BroadcastHashJoin" in text
    # The only exchange below the join feeds the per-split aggregate.
    data_side = text.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in data_side.split("BroadcastHashJoin")[1]
