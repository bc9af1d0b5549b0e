"""Ingest batches into the store and quarantine invalid edges."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.operators.history import get_records_to_upsert
from ringwatch.operators.quality import with_edge_rejection_reason
from ringwatch.runtime.parallel import run_in_parallel
from ringwatch.runtime.scratch import materialize, scratch_scope
from ringwatch.sources.schemas import (
    BASE_TABLES,
    LOGISTICS,
    ORDERS,
    SCHEMAS,
    SELLERS,
    validate_schema,
)
from ringwatch.sources.store import Store
from ringwatch.sources.tables import Marketplace, check_files, count_table_rows

log = logging.getLogger(__name__)

CURRENT_SELLERS = "sellers_current"
VALIDATED_EDGES = "validated_edges"
QUARANTINE = "quarantine"


def load_delivery(
    batch: Marketplace,
    store: Store,
    table_names: Sequence[str] = BASE_TABLES,
    batch_id: str | None = None,
) -> dict[str, int]:
    """Append a batch to the stored base tables as is, and return its row count per table.

    All files are validated first, so one invalid file rejects the batch before anything is written. A failed load
    is safe to retry: appends are idempotent per table and ``batch_id``, which defaults to a fingerprint of the files.
    """

    def append_batch(name: str) -> int:
        return store.append_table(
            name, batch.table(name), batch_id or batch.fingerprint(name)
        )

    run_in_parallel(
        store.spark,
        *[
            partial(check_files, store.spark, batch.folder, name)
            for name in table_names
        ],
    )
    row_counts = dict(
        zip(
            table_names,
            run_in_parallel(
                store.spark, *[partial(append_batch, name) for name in table_names]
            ),
        )
    )
    log.info("Loaded %s.", row_counts)
    return row_counts


def get_stored_row_counts(
    store: Store, table_names: Sequence[str] = BASE_TABLES
) -> DataFrame:
    """Return ``(table_name, row_count)`` for the stored tables as a post-load audit."""
    return count_table_rows({name: store.read(name) for name in table_names})


def merge_sellers(batch_df: DataFrame, store: Store) -> int:
    """Upsert a batch into the current sellers table and return the new table version.

    A stored row is replaced in full, and only by a newer record, so replaying a batch changes no rows. Only changed
    rows are written. Each records the operation in ``change`` and the table version in ``changed_in``.
    """
    validate_schema(batch_df.schema, SELLERS)
    table = store.table(CURRENT_SELLERS)
    existing_df = table.read_or_empty(SCHEMAS[SELLERS]).select("node_id", "loaded_at")
    version = table.version() + 1
    changes = get_records_to_upsert(batch_df, existing_df).selectExpr(
        *SCHEMAS[SELLERS].names,
        "if(replaced IS NULL, 'inserted', 'updated') AS change",
        f"{version}L AS changed_in",
    )
    table.upsert(changes, ["node_id"])
    return version


def get_sellers_with_merge_outcome(store: Store, since_version: int = 0) -> DataFrame:
    """Return the current sellers with their last merge ``outcome``, or ``kept`` if unchanged since ``since_version``."""
    outcome = F.when(F.col("changed_in") > since_version, F.col("change")).otherwise(
        "kept"
    )
    return store.read(CURRENT_SELLERS).select(
        *SCHEMAS[SELLERS].names, outcome.alias("outcome")
    )


def validate_edges(tables: Marketplace, store: Store) -> dict[str, DataFrame]:
    """Check that both endpoints of each order and logistics edge exist, and store the rows partitioned by status.

    Each table is read and written once, into ``accepted`` and ``quarantined`` partitions. See ``validated_edges``
    for the return value.
    """
    status = F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
    node_id_dfs = [
        nodes.select("node_id").distinct()
        for nodes in (tables.sellers, tables.warehouses)
    ]
    with scratch_scope():
        seller_ids, warehouse_ids = run_in_parallel(
            store.spark, *[partial(materialize, df) for df in node_id_dfs]
        )
        edge_tables = {
            ORDERS: with_edge_rejection_reason(
                tables.orders, seller_ids, warehouse_ids
            ).withColumn("status", status),
            LOGISTICS: with_edge_rejection_reason(
                tables.logistics, warehouse_ids, warehouse_ids
            ).withColumn("status", status),
        }
        store.table_set(VALIDATED_EDGES).publish(edge_tables, partition_by=["status"])
    return validated_edges(store)


def validated_edges(store: Store) -> dict[str, DataFrame]:
    """Return the accepted rows by table, plus a quarantine table of full rows with ``table_name`` and ``reason``."""
    edge_tables = store.table_set(VALIDATED_EDGES).read()
    accepted_tables = {
        name: df.filter("status = 'accepted'").select(SCHEMAS[name].names)
        for name, df in edge_tables.items()
    }
    quarantined_orders, quarantined_logistics = [
        df.filter("status = 'quarantined'")
        .drop("status")
        .withColumn("table_name", F.lit(name))
        for name, df in edge_tables.items()
    ]
    return {
        **accepted_tables,
        QUARANTINE: quarantined_orders.unionByName(
            quarantined_logistics, allowMissingColumns=True
        ),
    }
