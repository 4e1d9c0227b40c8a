"""Physical plans: no Python per row, one JSON parse, one shuffle for
ingestion, filters and column pruning at the scan."""

from __future__ import annotations

import pytest

from pointlake.operators import envelopes
from pointlake.operators import messages as M
from pointlake.plans import log, store
from pointlake.sources import read_messages, table_path
from pointlake.streaming import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(log.filter_topic(spark, data_dir, "site/+/+/telemetry"))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "StringStartsWith(topic,site/)" in scan
    assert "payload" not in scan


def test_exact_topic_filter_is_an_equality(spark, data_dir):
    messages = read_messages(spark, table_path(data_dir, "mqtt_messages"))
    plan = _plan(M.filter_topic(messages, "site/s01/press-07/telemetry").select("msg_id"))
    assert "EqualTo(topic,site/s01/press-07/telemetry)" in plan


def test_bucket_listing_prunes_columns_and_pushes_names(spark, data_dir):
    plan = _plan(store.list_measurements(spark, data_dir))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "EqualTo(org,orion-metals)" in scan and "EqualTo(bucket,telemetry)" in scan
    assert "ReadSchema: struct<org:string,bucket:string,measurement:string>" in scan


def _exchange_inputs(spark, df) -> list[str]:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    inputs = []
    for block in text.split("\n\n"):
        head = block.strip().splitlines()[0] if block.strip() else ""
        if ") Exchange" in head or ") ShuffleExchange" in head:
            inputs += [line for line in block.splitlines() if line.startswith("Input")]
    return inputs


def test_traffic_queries_shuffle_no_payload(spark, data_dir):
    for query in (log.message_size_by_topic, log.messages_per_minute, log.duplicate_deliveries):
        inputs = _exchange_inputs(spark, query(spark, data_dir))
        assert inputs and all("payload" not in line for line in inputs), inputs


def test_envelope_and_line_views_parse_each_payload_once(spark, data_dir):
    for query in (log.parse_points, log.explode_envelopes, log.check_mode, log.check_data, log.accept_prefix,
                  log.join_lines, log.point_lag_by_topic):
        df = query(spark, data_dir)
        assert _plan(df).count("parseJson") <= 1, query.__name__


def test_reject_counts_judge_each_message_once(spark, data_dir):
    plan = _plan(jobs.reject_counts(read_messages(spark, table_path(data_dir, "mqtt_messages")), 300_000_000))
    assert plan.count("parseJson") == 1
    # The pattern that settles most lines stands once in each validation.
    assert plan.count("(?![ #])") == 1


@pytest.fixture
def validations(monkeypatch) -> list:
    """Grows by one with every validation of a log."""
    calls, validated = [], envelopes.validated

    def counted(*args, **kwargs):
        calls.append(args)
        return validated(*args, **kwargs)

    monkeypatch.setattr(envelopes, "validated", counted)
    return calls
