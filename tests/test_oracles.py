"""Each job with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest

from noteflow.plans import log_health as LH
from noteflow.plans import tasks as TK
from noteflow.plans import traffic as TR
from tests.oracle import duck, duck_rows, same_rows, spark_rows

PAIRS = [
    ("pending_tasks", TK.pending_tasks, TK.PENDING_TASKS_SQL),
    ("select_list", TK.select_list, TK.SELECT_LIST_SQL),
    ("latest_task_state", TK.latest_task_state, TK.LATEST_TASK_STATE_SQL),
    ("task_status_changes", TK.task_status_changes, TK.TASK_STATUS_CHANGES_SQL),
    ("list_status_summary", TK.list_status_summary, TK.LIST_STATUS_SUMMARY_SQL),
    ("log_bounds", LH.log_bounds, LH.LOG_BOUNDS_SQL),
    ("partition_spread", LH.partition_spread, LH.PARTITION_SPREAD_SQL),
    ("offset_gaps", LH.offset_gaps, LH.OFFSET_GAPS_SQL),
    ("assign_partitions", LH.assign_partitions, LH.ASSIGN_PARTITIONS_SQL),
    ("retain_by_time", LH.retain_by_time, LH.RETAIN_BY_TIME_SQL),
    ("retain_by_size", LH.retain_by_size, LH.RETAIN_BY_SIZE_SQL),
    ("compact_log", LH.compact_log, LH.COMPACT_LOG_SQL),
    ("sample_records", LH.sample_records, LH.SAMPLE_RECORDS_SQL),
    ("seek_offsets_by_time", LH.seek_offsets_by_time, LH.SEEK_OFFSETS_BY_TIME_SQL),
    ("committed_offsets", LH.committed_offsets, LH.COMMITTED_OFFSETS_SQL),
    ("consumer_lag", LH.consumer_lag, LH.CONSUMER_LAG_SQL),
    ("unread_records", LH.unread_records, LH.UNREAD_RECORDS_SQL),
    ("unread_expiring", LH.unread_expiring, LH.UNREAD_EXPIRING_SQL),
    ("group_read_overlap", LH.group_read_overlap, LH.GROUP_READ_OVERLAP_SQL),
    ("delivery_audit", LH.delivery_audit, LH.DELIVERY_AUDIT_SQL),
    ("check_order", LH.check_order, LH.CHECK_ORDER_SQL),
    ("commit_regressions", LH.commit_regressions, LH.COMMIT_REGRESSIONS_SQL),
    ("keys_split_across_partitions", LH.keys_split_across_partitions,
     LH.KEYS_SPLIT_ACROSS_PARTITIONS_SQL),
    ("key_sessions", LH.key_sessions, LH.KEY_SESSIONS_SQL),
    ("hourly_topic_throughput", TR.hourly_topic_throughput, TR.HOURLY_TOPIC_THROUGHPUT_SQL),
    ("duplicate_payloads", TR.duplicate_payloads, TR.DUPLICATE_PAYLOADS_SQL),
    ("top_keys", TR.top_keys, TR.TOP_KEYS_SQL),
    ("redelivery_rate", TR.redelivery_rate, TR.REDELIVERY_RATE_SQL),
    ("consumer_throughput", TR.consumer_throughput, TR.CONSUMER_THROUGHPUT_SQL),
    ("notebook_activity", TR.notebook_activity, TR.NOTEBOOK_ACTIVITY_SQL),
    ("delivery_latency", TR.delivery_latency, TR.DELIVERY_LATENCY_SQL),
    ("task_to_notebook_latency", TR.task_to_notebook_latency, TR.TASK_TO_NOTEBOOK_LATENCY_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql(spark, folder, con, name, job, sql):
    ok, why = same_rows(spark_rows(job(spark, folder)), duck_rows(con, sql))
    assert ok, f"{name}: {why}"


SMALL_CHUNKS = [
    ("offset_gaps", lambda s, r: LH.L.offset_gaps(LH.table(s, r, "records"), chunk=3),
     LH.OFFSET_GAPS_SQL),
    ("retain_by_size", lambda s, r: LH.L.retain_by_size(LH.table(s, r, "records"), 1_000_000,
                                                        chunk=4), LH.RETAIN_BY_SIZE_SQL),
    ("check_order", lambda s, r: LH.M.check_order(LH.table(s, r, "records"), chunk=3),
     LH.CHECK_ORDER_SQL),
    ("commit_regressions", lambda s, r: LH.M.commit_regressions(
        LH.table(s, r, "offset_commits"), chunk=5), LH.COMMIT_REGRESSIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", SMALL_CHUNKS, ids=[p[0] for p in SMALL_CHUNKS])
def test_matches_sql_with_small_chunks(spark, folder, con, name, job, sql):
    ok, why = same_rows(spark_rows(job(spark, folder)), duck_rows(con, sql))
    assert ok, f"{name}: {why}"
