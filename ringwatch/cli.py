"""Find risky and linked sellers in a marketplace. Each command is one job for a scheduler to run."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from ringwatch.functions.risk import DEFAULT_POLICY, RISK_LEVELS, RiskPolicy
from ringwatch.graph.projection import NATURAL, UNDIRECTED
from ringwatch.operators.reports import ALL, risk_distribution
from ringwatch.plans import (
    alerting,
    dashboards,
    graph_tables,
    loading,
    scores,
    serving,
    training,
)
from ringwatch.queries.catalog import QUERIES
from ringwatch.runtime import files
from ringwatch.runtime.session import build_session
from ringwatch.sources import synthetic
from ringwatch.sources.schemas import ALERT_LOG, BASE_TABLES, ORDERS, SCHEMAS, SELLERS
from ringwatch.sources.store import Store
from ringwatch.sources.tables import Marketplace, get_table_path, count_table_rows
from ringwatch.streaming import alerts, identity, monitor, orders, risk, sinks
from ringwatch.streaming.sources import read_stream

# Each streaming command: the tables it follows, and the queries it starts on them.
STREAMS = {
    "capture-sellers": (
        [SELLERS],
        [partial(sinks.capture, name=SELLERS), identity.start_seller_register],
    ),
    "capture-orders": ([ORDERS], [partial(sinks.capture, name=ORDERS)]),
    "risk": ([SELLERS], [risk.start_realtime_risk]),
    "risk-counts": ([SELLERS], [risk.start_risk_counts]),
    "alerts": ([SELLERS], [alerts.start_high_risk_alerts]),
    "digests": ([ALERT_LOG], [alerts.start_alert_digests]),
    "bank-links": ([SELLERS], [identity.start_shared_bank_edges]),
    "entities": ([SELLERS], [identity.start_seller_entities]),
    "order-flows": ([ORDERS], [orders.start_order_flows]),
    "order-upsert": (
        [ORDERS],
        [orders.start_order_upsert, orders.start_order_quarantine],
    ),
    "return-bursts": ([ORDERS], [orders.start_return_bursts]),
    "exposure": ([SELLERS, ORDERS], [orders.start_high_risk_exposure]),
}
SCORING_STREAMS = ("risk", "risk-counts", "alerts", "exposure")
POLICY_OPTIONS = ("--weights", "--thresholds", "--orientation")


def _tables(store: Store, args: argparse.Namespace) -> Marketplace:
    return Marketplace(store.spark, args.input) if args.input else store.marketplace()


def _build_risk_policy(args: argparse.Namespace) -> RiskPolicy:
    return RiskPolicy(*args.weights, *args.thresholds, args.orientation)


def _load_risk_table(store: Store, live: bool) -> DataFrame:
    return risk.read_realtime_risk(store) if live else store.read(scores.RISK_MASTER)


def generate(store: Store, args: argparse.Namespace) -> DataFrame:
    """Fill a new store with an invented marketplace that has fraud rings planted in it."""
    tables = synthetic.generate_tables(
        store.spark, args.sellers, args.warehouses, args.orders, args.legs, args.seed
    )
    tables[SELLERS] = synthetic.inject_rings(
        tables[SELLERS], args.rings, seed=args.seed
    )
    for name, rows in tables.items():
        rows.write.parquet(get_table_path(store.root, name))
    return loading.get_stored_row_counts(store)


def load(store: Store, args: argparse.Namespace) -> DataFrame:
    """Check a delivery against the schemas and append it to the stored tables, once however often this runs."""
    loading.load_delivery(_tables(store, args), store, args.tables, args.delivery_id)
    return loading.get_stored_row_counts(store, args.tables)


def merge_sellers(store: Store, args: argparse.Namespace) -> DataFrame:
    """Merge a delivery of sellers into the table that has one row per seller."""
    version = loading.merge_sellers(_tables(store, args).sellers, store)
    return (
        loading.get_sellers_with_merge_outcome(store, since_version=version - 1)
        .groupBy("outcome")
        .count()
    )


def validate(store: Store, args: argparse.Namespace) -> DataFrame:
    """Split orders and transport legs into accepted and quarantined rows."""
    return count_table_rows(loading.validate_edges(_tables(store, args), store))


def export_graphs(store: Store, args: argparse.Namespace) -> DataFrame:
    """Publish the node and edge tables and the labelled property graph."""
    tables = _tables(store, args)
    plain = graph_tables.build_graph_tables(tables, store)
    labelled = graph_tables.export_property_graph(tables, store)
    return count_table_rows({**plain, **labelled})


def refresh(store: Store, args: argparse.Namespace) -> DataFrame:
    """Publish a new version of the PageRank, community and entity tables (every 15 minutes)."""
    published = scores.refresh_graph_scores(
        partial(_tables, store, args), store, orientation=args.orientation
    )
    return count_table_rows(published)


def score(store: Store, args: argparse.Namespace) -> DataFrame:
    """Refresh the graph scores and replace the risk table."""
    return risk_distribution(
        scores.build_risk_master(_tables(store, args), store, _build_risk_policy(args))
    )


def rescore(store: Store, args: argparse.Namespace) -> DataFrame:
    """Replace the risk table under another policy, keeping the published communities and entities."""
    return risk_distribution(
        scores.rescore_with_policy(
            _tables(store, args), store, _build_risk_policy(args)
        )
    )


def sellers(store: Store, args: argparse.Namespace) -> DataFrame:
    """List the sellers of a platform and level from the stored risk table, riskiest first."""
    answers = serving.serve_risk_requests(
        _load_risk_table(store, args.live), list(product(args.platform, args.level))
    )
    for (platform, level), count in answers.counts.items():
        print(f"{platform}, {level}: {count} sellers")
    if args.output:
        answers.rows.write.parquet(args.output)
    return answers.rows.orderBy("display_rank", "platform_choice", "level_choice")


def duplicates(store: Store, args: argparse.Namespace) -> DataFrame:
    """Publish the entities with several accounts from the stored risk table, ranked by fraud count."""
    return serving.publish_duplicate_groups(
        _load_risk_table(store, args.live), store
    ).orderBy("display_rank")


def queue(store: Store, args: argparse.Namespace) -> DataFrame:
    """Publish the ranked work list of entities to investigate or monitor, from the stored risk table."""
    current = _load_risk_table(store, args.live)
    tables = _tables(store, args)
    return serving.publish_investigation_queue(current, tables, store).orderBy(
        "queue_rank"
    )


def alert(store: Store, args: argparse.Namespace) -> None:
    """Log every HIGH seller that was never logged (every 5 minutes)."""
    alerting.log_new_alerts(_load_risk_table(store, args.live), store, args.as_of)


def digest(store: Store, args: argparse.Namespace) -> None:
    """Add the summary of the last ten minutes to the outbox (every 10 minutes)."""
    alerting.enqueue_alert_digest(store, args.as_of)


def dashboard(store: Store, args: argparse.Namespace) -> DataFrame:
    """Publish the tables behind the batch dashboard or the live one."""
    current = _load_risk_table(store, args.live)
    tables = _tables(store, args)
    if args.live:
        return dashboards.publish_live_dashboard(
            current, store.read(ALERT_LOG), tables, store
        )[dashboards.HEADLINE_KPIS]
    return dashboards.publish_snapshot_dashboard(current, tables, store)[
        dashboards.HEADLINE_KPIS
    ]


def network(store: Store, args: argparse.Namespace) -> DataFrame:
    """Publish the whole network, with risk attributes and order flows."""
    current = _load_risk_table(store, args.live)
    tables = _tables(store, args)
    return count_table_rows(dashboards.publish_network_view(current, tables, store))


def cycle(store: Store, args: argparse.Namespace) -> None:
    """Run one cycle of the monitor: capture, refresh, score, alert and digest."""
    monitor.run_monitor_cycle(args.input, store, args.as_of, _build_risk_policy(args))


def stream(store: Store, args: argparse.Namespace) -> None:
    """Keep a table current from the rows that arrive in the input folder."""
    names, jobs = STREAMS[args.job]
    if args.job in SCORING_STREAMS:
        jobs = [partial(job, policy=_build_risk_policy(args)) for job in jobs]
    streams = [
        read_stream(store.spark, args.input or store.root, name) for name in names
    ]
    sinks.await_all(
        *[
            job(
                *streams,
                store,
                every=sinks.TRIGGER_AVAILABLE_NOW if args.catch_up else args.every,
            )
            for job in jobs
        ]
    )


def train(store: Store, args: argparse.Namespace) -> None:
    """Train a model on the data before a cutoff, test it on the rest, and store it."""
    fit = (
        training.train_fraud_model
        if args.model == "fraud"
        else training.train_return_model
    )
    fit(_tables(store, args), store, args.cutoff)


def predict(store: Store, args: argparse.Namespace) -> DataFrame:
    """Store the probabilities that a stored model gives today's sellers, or the orders from a cutoff on."""
    if args.model == "fraud":
        predictions = training.score_with_fraud_model(_tables(store, args), store)
    elif args.cutoff:
        predictions = training.score_with_return_model(
            _tables(store, args), store, args.cutoff
        )
    else:
        raise SystemExit("Scoring orders needs --cutoff.")
    return store.replace_table(f"{args.model}_predictions", predictions)


def query(store: Store, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query and store its result as the table reports/<name>."""
    return store.replace_table(
        f"reports/{args.name}",
        QUERIES[args.name](store.spark, args.input or store.root),
    )


def superseded(store: Store, args: argparse.Namespace) -> None:
    """Print the data folders of stored results that their last 30 versions do not use. Nothing is deleted."""
    for name in args.names or files.list_names(store.spark, store.root):
        for path in store.table(name).superseded_folders():
            print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ringwatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    weights = [
        DEFAULT_POLICY.return_rate_weight,
        DEFAULT_POLICY.pagerank_weight,
        DEFAULT_POLICY.fraud_flag_weight,
    ]
    thresholds = [DEFAULT_POLICY.high_above, DEFAULT_POLICY.medium_above]
    shared = {
        "--input": {"help": "folder of input tables; by default those in the store"},
        "--as-of": {
            "type": datetime.fromisoformat,
            "help": "time of the run; by default now",
        },
        "--live": {
            "action": "store_true",
            "help": "use the risk table that `stream risk` keeps",
        },
        "--orientation": {
            "choices": [NATURAL, UNDIRECTED],
            "default": NATURAL,
            "help": "of orders, for PageRank",
        },
        "--weights": {
            "type": float,
            "nargs": 3,
            "default": weights,
            "metavar": ("RETURNS", "PAGERANK", "FLAG"),
        },
        "--thresholds": {
            "type": float,
            "nargs": 2,
            "default": thresholds,
            "metavar": ("HIGH", "MEDIUM"),
        },
        "model": {"choices": ["fraud", "returns"]},
    }

    def command(run: Callable, *options: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(run)
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=summary, description=summary
        )
        sub.set_defaults(run=run)
        sub.add_argument(
            "--store", required=True, help="folder of stored tables and checkpoints"
        )
        for option in options:
            sub.add_argument(option, **shared[option])
        return sub

    sub = command(generate)
    sizes = {
        "sellers": 500,
        "warehouses": 30,
        "orders": 10_000,
        "legs": 2_000,
        "rings": 10,
        "seed": 42,
    }
    for name, default in sizes.items():
        sub.add_argument(f"--{name}", type=int, default=default)
    sub = command(load)
    sub.add_argument("--input", required=True, help="folder of the delivery")
    sub.add_argument("--tables", nargs="+", choices=list(SCHEMAS), default=BASE_TABLES)
    sub.add_argument(
        "--delivery-id",
        help="what makes this delivery the same as another; by default its files",
    )
    command(merge_sellers, "--input")
    command(validate, "--input")
    command(export_graphs, "--input")
    command(refresh, "--input", "--orientation")
    command(score, "--input", *POLICY_OPTIONS)
    command(rescore, "--input", *POLICY_OPTIONS)
    sub = command(sellers, "--live")
    sub.add_argument(
        "--platform", nargs="+", default=[ALL], help=f"exact names, or {ALL}"
    )
    sub.add_argument("--level", nargs="+", choices=[ALL, *RISK_LEVELS], default=[ALL])
    sub.add_argument("--output", help="a new folder for the whole answer, as Parquet")
    command(duplicates, "--live")
    command(queue, "--input", "--live")
    command(alert, "--as-of", "--live")
    command(digest, "--as-of")
    command(dashboard, "--input", "--live")
    command(network, "--input", "--live")
    command(cycle, "--as-of", *POLICY_OPTIONS).add_argument(
        "--input", required=True, help="the inbox"
    )
    sub = command(stream, "--input", *POLICY_OPTIONS)
    sub.add_argument("job", choices=list(STREAMS))
    sub.add_argument(
        "--every", default=sinks.TRIGGER_EVERY_MINUTE, help="trigger interval"
    )
    sub.add_argument(
        "--catch-up", action="store_true", help="process what has arrived, then stop"
    )
    command(train, "model", "--input").add_argument(
        "--cutoff", type=datetime.fromisoformat, required=True
    )
    command(predict, "model", "--input").add_argument(
        "--cutoff", type=datetime.fromisoformat
    )
    command(query, "--input").add_argument(
        "name", choices=list(QUERIES), metavar="name", help=", ".join(QUERIES)
    )
    command(superseded).add_argument(
        "names", nargs="*", help="such as graph_scores; by default all but the reports"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show the first rows of its summary, if it has one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ringwatch").setLevel(logging.INFO)
    summary = args.run(
        Store(spark or build_session(f"ringwatch {args.run.__name__}"), args.store),
        args,
    )
    if summary is not None:
        summary.show(truncate=40)
