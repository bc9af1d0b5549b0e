"""End-to-end tests for the CLI commands, in the order an operator would run them."""

import re
from pathlib import Path

import pytest

from ringwatch.cli import main
from ringwatch.plans.dashboards import HEADLINE_KPIS, LIVE_DASHBOARD
from ringwatch.queries.catalog import QUERIES
from tests.builders import make_timestamp, collect_sorted_rows, seller, write_tables


def test_pipeline_produces_alerts_and_live_dashboard_from_generated_data(
    spark, store, tmp_path, capsys
):
    delivery_dir = str(tmp_path / "delivery")
    main(
        [
            "generate",
            "--store",
            delivery_dir,
            "--sellers",
            "100",
            "--orders",
            "500",
            "--rings",
            "4",
        ],
        spark,
    )
    for command in (
        ["load", "--input", delivery_dir],
        ["score", "--thresholds", "50", "20"],
        ["alert", "--as-of", "2025-01-02"],
        ["digest", "--as-of", "2025-01-02T00:10"],
        ["stream", "risk", "--catch-up"],
        ["queue"],
        ["dashboard", "--live"],
        ["query", "risk_kpis"],
    ):
        main([*command, "--store", store.root], spark)
    kpis = store.read("reports/risk_kpis").first()
    assert kpis.suspicious_pairs == 40 and "suspicious_pairs" in capsys.readouterr().out
    assert (
        collect_sorted_rows(store.read("fraud_alert_log"), "alert_time")
        == [(make_timestamp(1),)] * kpis.fraud_count
    )
    assert store.read("alert_digest_outbox").first().alert_count == kpis.fraud_count
    assert (
        store.table_set(LIVE_DASHBOARD).read()[HEADLINE_KPIS].first().high_risk
        == kpis.high_risk
    )


def test_batch_and_stream_apply_same_policy_and_requests_are_read_only(
    spark, store, tmp_path, capsys, written
):
    sellers = [
        seller(1, rate=0.3),
        seller(2, rate=0.9),
        seller(3),
        seller(4, rate=0.8, platform="Olmishop"),
    ]
    input_dir = write_tables(tmp_path / "input", sellers=sellers)
    output_dir = str(tmp_path / "answer")
    policy_args = [
        "--weights",
        "100",
        "0",
        "0",
        "--thresholds",
        "20",
        "5",
        "--orientation",
        "UNDIRECTED",
    ]
    for command in (
        ["score"],
        ["rescore", *policy_args],
        ["stream", "risk", "--catch-up", *policy_args],
    ):
        main([*command, "--input", input_dir, "--store", store.root], spark)
    batch_df = store.read("seller_risk_master")
    assert collect_sorted_rows(
        store.read("seller_risk_realtime"), *batch_df.columns
    ) == collect_sorted_rows(batch_df)

    written.clear()
    request_args = [
        "--platform",
        "Zentrova",
        "--level",
        "HIGH",
        "LOW",
        "--output",
        output_dir,
    ]
    main(["sellers", *request_args, "--store", store.root], spark)
    assert (
        "Zentrova, HIGH: 2 sellers\nZentrova, LOW: 0 sellers" in capsys.readouterr().out
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), "display_rank", "node_id", "risk_score"
    ) == [(1, 2, 90.0), (2, 1, 30.0)]
    assert written == [] and store.table("seller_risk_master").version() == 2


def test_rejects_unknown_query_before_starting_spark(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nothing", "--store", "unused"])
    assert "invalid choice" in capsys.readouterr().err


def test_docs_list_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE) == list(QUERIES)
