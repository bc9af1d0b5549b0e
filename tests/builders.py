"""Builders for small input tables. All names, bank accounts and tax numbers are synthetic test data."""

from __future__ import annotations

import random
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ringwatch.graph.projection import NATURAL, Graph, Relationship, project_graph
from ringwatch.runtime.literals import create_local_df
from ringwatch.sources.schemas import SCHEMAS


def make_timestamp(days: float = 0, **offset: float) -> datetime:
    """Return a UTC timestamp at the given offset from 2025-01-01; day 59 is March 1."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=days, **offset)


def seller(
    node_id: int,
    account: str | None = None,
    rate: float | None = 0.1,
    flag: int | None = 0,
    **others,
) -> dict:
    defaults = {
        "seller_name": f"Seller {node_id}",
        "platform": "Zentrova",
        "city": "Aldmoor",
        "loaded_at": make_timestamp(),
    }
    return {
        "node_id": node_id,
        "bank_account": account,
        "return_rate": rate,
        "fraud_flag": flag,
        **defaults,
        **others,
    }


def warehouse(node_id: int, **others) -> dict:
    return {
        "node_id": node_id,
        "city": "Aldmoor",
        "loaded_at": make_timestamp(),
        **others,
    }


def make_order(
    source: int | None, target: int | None, value: float | None = 10.0, **others
) -> dict:
    defaults = {
        "return_claimed": 0,
        "route_deviation": 0,
        "delivery_delay": 1,
        "ordered_at": make_timestamp(1),
        "loaded_at": make_timestamp(1),
    }
    return {
        "source_node_id": source,
        "target_node_id": target,
        "order_value": value,
        **defaults,
        **others,
    }


def _to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def make_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of input table ``name``; omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def append_input_file(folder: Path | str, name: str, rows: Iterable[dict]) -> None:
    """Atomically add one Parquet file to a table's directory."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(_to_arrow_table(name, rows), temp_path)
    temp_path.rename(table_dir / temp_path.name[1:])


def write_tables(folder: Path, files: int = 1, **tables: Sequence[dict]) -> str:
    """Write each input table as ``files`` Parquet files and return the directory; omitted tables are empty."""
    for name in SCHEMAS:
        for file_index in range(files):
            append_input_file(folder, name, tables.get(name, [])[file_index::files])
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last, with timezone-aware timestamps."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*[column.to_pylist() for column in arrow_table.columns])
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def _make_node_df(spark: SparkSession, ids: Iterable[int]) -> DataFrame:
    return create_local_df(spark, [(node,) for node in set(ids)], "node_id long")


def make_edge_df(spark: SparkSession, edges: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, edges, "source_node_id long, target_node_id long")


def make_homogeneous_graph(
    spark: SparkSession,
    edges: Sequence[tuple[int, int]],
    isolated: Sequence[int] = (),
    orientation: str = NATURAL,
) -> Graph:
    """Build a graph with the single node type ``node``."""
    nodes_df = _make_node_df(
        spark, [*isolated, *[endpoint for edge in edges for endpoint in edge]]
    )
    return project_graph(
        {"node": nodes_df},
        {"link": Relationship(make_edge_df(spark, edges), "node", "node", orientation)},
    )


def make_bipartite_graph(
    spark: SparkSession, edges: Sequence[tuple[int, int]], orientation: str = NATURAL
) -> Graph:
    """Build a bipartite graph with edges from ``seller`` nodes to ``warehouse`` nodes."""
    nodes = {
        "seller": _make_node_df(spark, [edge[0] for edge in edges]),
        "warehouse": _make_node_df(spark, [edge[1] for edge in edges]),
    }
    return project_graph(
        nodes,
        {
            "orders": Relationship(
                make_edge_df(spark, edges), "seller", "warehouse", orientation
            )
        },
    )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate synthetic tables covering the edge cases that the schemas allow.

    The data includes nulls in every optional column, duplicate rows, minimum and maximum 64-bit ids, ids shared
    by both node tables, deliberately malformed text, timestamps on period boundaries, and key skew: one seller,
    warehouse, account and order id each appear in about a third of the relevant rows.
    """
    rng = random.Random(seed)
    seller_ids = [-(2**63), -7, 0, 2**63 - 1, *range(1, 70)]
    warehouse_ids = [3, -7, 2**63 - 1, *range(100, 109)]
    cities = ["Aldmoor", "aldmoor ", "", "Zürich", "Zürich"]
    platforms = ["Zentrova", "Zentrova", " ZENTROVA", "", "Écho", "écho", "\tKirabazo"]
    names = ["", " padded ", "a | b", "line\nbreak", "\U0001f600" * 20, "x" * 500]

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def choose_skewed(values: Sequence):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def random_timestamp() -> datetime:
        return make_timestamp(
            rng.choice([0, 31, 59, rng.randrange(90), rng.randrange(90)]),
            minutes=rng.choice([0, 0, 10, 95]),
        )

    def with_duplicates(rows: Iterable[dict]) -> list[dict]:
        all_rows = [
            copy for row in rows for copy in [row] * rng.choice([1, 1, 1, 1, 2])
        ]
        return rng.sample(all_rows, len(all_rows))

    accounts = [
        "AGENT",
        "",
        "ac-1",
        "AC 1",
        "--",
        "ıd",
        *[f"AC{number}" for number in range(120)],
    ]
    sellers = {
        (node_id, loaded_at): seller(
            node_id,
            maybe_null(
                choose_skewed(accounts) if node_id < 35 else rng.choice(accounts[-40:])
            ),
            maybe_null(
                rng.choice(
                    [
                        0.2334,
                        0.2333,
                        0.9,
                        0.9001,
                        0.0115,
                        -1.0,
                        14.5,
                        round(rng.random(), 4),
                    ]
                )
            ),
            maybe_null(rng.choice([0, 0, 1])),
            seller_name=maybe_null(rng.choice(names)),
            platform=maybe_null(rng.choice(platforms)),
            city=maybe_null(rng.choice(cities)),
            gst_number=maybe_null(rng.choice(accounts[1:])),
            reg_days_ago=maybe_null(rng.randrange(-1, 2000)),
            loaded_at=loaded_at,
        )
        for node_id in [*seller_ids, *[choose_skewed(seller_ids) for _ in range(90)]]
        for loaded_at in [random_timestamp()]
    }
    warehouses = {
        (node_id, loaded_at): warehouse(
            node_id, city=maybe_null(rng.choice(cities)), loaded_at=loaded_at
        )
        for node_id in [*warehouse_ids, *warehouse_ids[:5]]
        for loaded_at in [random_timestamp()]
    }
    orders = [
        make_order(
            maybe_null(
                choose_skewed(
                    [*seller_ids[:12], *seller_ids[:12], *seller_ids[:-8], 999]
                )
            ),
            maybe_null(choose_skewed([*warehouse_ids[:5], *warehouse_ids[:-1], 999])),
            maybe_null(
                rng.choice([0.0, -25.5, 8e6, *[round(rng.uniform(1, 500), 2)] * 6])
            ),
            order_id=maybe_null(
                choose_skewed(
                    ["HOT", "", "o-1", "O-1", *[f"O-{number}" for number in range(400)]]
                )
            ),
            delivery_delay=maybe_null(rng.choice([-1, 0, 2, 45])),
            return_claimed=maybe_null(rng.choice([0, 1])),
            route_deviation=maybe_null(rng.choice([0, 0, 1])),
            ordered_at=maybe_null(
                rng.choice(
                    [*[random_timestamp()] * 30, make_timestamp(-25_000, minutes=1)]
                )
            ),
            loaded_at=random_timestamp(),
        )
        for _ in range(1200)
    ]
    logistics = [
        {
            "source_node_id": maybe_null(choose_skewed([*warehouse_ids[:-2], 999])),
            "target_node_id": maybe_null(choose_skewed([*warehouse_ids[:-1], 999])),
            "courier": maybe_null(rng.choice(platforms)),
            "transit_days": maybe_null(rng.randrange(15)),
            "loss_count": maybe_null(rng.randrange(4)),
            "loaded_at": random_timestamp(),
        }
        for _ in range(120)
    ]
    alerts = [
        {
            "alert_time": make_timestamp(90, minutes=-5 * rng.randrange(-1, 30)),
            "seller_node_id": maybe_null(choose_skewed([*seller_ids[:20], 999])),
            "seller_name": maybe_null(rng.choice([*names, "～"])),
            "risk_score": maybe_null(61.5),
            "risk_level": maybe_null("HIGH"),
        }
        for _ in range(60)
    ]
    cases = [
        {
            "case_id": case_id,
            "seller_node_id": maybe_null(choose_skewed([*seller_ids, 999])),
            "closed_at": random_timestamp(),
            "confirmed_fraud": maybe_null(rng.choice([0, 0, 1, 2])),
        }
        for case_id in range(120)
    ]
    return {
        "sellers": with_duplicates(sellers.values()),
        "warehouses": with_duplicates(warehouses.values()),
        "seller_orders": with_duplicates(orders),
        "logistics": with_duplicates(logistics),
        "fraud_alert_log": with_duplicates(alerts),
        "case_outcomes": cases,
    }
