"""Generate synthetic marketplace data of any size for load tests, and inject fraud rings into seller tables.

Every random value is derived from a hash of the seed, the column and the row number. The data can therefore be
generated in parallel and is deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from itertools import accumulate
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.functions.clock import instant
from ringwatch.operators.ordering import get_top_k_rows
from ringwatch.operators.skew import lookup_join
from ringwatch.sources.schemas import LOGISTICS, ORDERS, SELLERS, WAREHOUSES

# Fictional names.
PLATFORMS = ("Bazaarly", "Cartwheel")
CITIES = (
    "Aldmoor",
    "Brightsea",
    "Corvale",
    "Dunmere",
    "Eastwick",
    "Farrow",
    "Glenholt",
    "Highby",
    "Ironby",
    "Jura",
)
COURIERS = ("Arrowpost", "Boxline", "Carrywell", "Dashfreight", "Everhaul")
PRODUCT_CATEGORIES = (
    "Textiles",
    "Tools",
    "Teas",
    "Lamps",
    "Cycles",
    "Audio",
    "Papers",
    "Toys",
)

# Probability distributions for delivery delay in days and parcels lost per transport leg.
DELIVERY_DELAY_DISTRIBUTION = {
    0: 0.40,
    1: 0.20,
    2: 0.15,
    3: 0.10,
    5: 0.08,
    7: 0.05,
    10: 0.02,
}
LOSS_COUNT_DISTRIBUTION = {0: 0.5, 1: 0.25, 2: 0.125, 3: 0.125}

# Fractions of sellers flagged for fraud, orders returned and orders with a route deviation.
FRAUD_SHARE = 0.08
RETURN_SHARE = 0.15
DEVIATION_SHARE = 0.10

# Return rates follow a beta distribution (a, b) and order values a log-normal one (mu, sigma).
RETURN_RATE_BETA = (2, 8)
ORDER_VALUE_LOG_NORMAL = (8, 1.2)

# Ranges for days since seller registration and transit days per transport leg.
REGISTRATION_DAYS = range(30, 2000)
TRANSIT_DAYS = range(1, 15)

# Format strings for tax numbers, warehouse names and order IDs.
TAX_NUMBER_FORMAT = "27%s%s%08dZ%d"
WAREHOUSE_NAME_FORMAT = "WH-%s-%d"
ORDER_ID_FORMAT = "ORD%07d"

_DEFAULT_START_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)


class _RandomColumnGenerator:
    """Builds deterministic random columns over ``spark.range``. Each name selects an independent random stream."""

    def __init__(self, seed: int, table_name: str) -> None:
        self._stream = f"{seed}/{table_name}"

    def below(self, name: str, upper_bound: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(f"{self._stream}/{name}"), "id"), F.lit(upper_bound)
        )

    def within(self, name: str, values: range) -> Column:
        return values.start + self.below(name, len(values))

    def uniform(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return (self.below(name, 2**52) + 0.5) / 2**52

    def flag(self, name: str, probability: float) -> Column:
        return (self.uniform(name) < probability).cast("long")

    def one_of(self, name: str, options: Sequence[str]) -> Column:
        return F.lit(list(options))[self.below(name, len(options))]

    def weighted(self, name: str, probabilities: Mapping[int, float]) -> Column:
        sample = self.uniform(name)
        thresholds = list(accumulate(probabilities.values()))[:-1]
        return F.lit(list(probabilities))[
            sum((sample >= threshold).cast("int") for threshold in thresholds)
        ].cast("long")

    def beta(self, name: str, a: int, b: int) -> Column:
        """Sample Beta(a, b) for integer parameters as the ``a``-th smallest of ``a + b - 1`` uniform samples."""
        return F.sort_array(
            F.array(*[self.uniform(f"{name}/{i}") for i in range(a + b - 1)])
        )[a - 1]

    def log_normal(self, name: str, mu: float, sigma: float) -> Column:
        radius = F.sqrt(-2 * F.log(self.uniform(f"{name}/radius")))
        return F.exp(
            mu + sigma * radius * F.cos(2 * math.pi * self.uniform(f"{name}/angle"))
        )


def generate_tables(
    spark: SparkSession,
    n_sellers: int = 500,
    n_warehouses: int = 30,
    n_orders: int = 10_000,
    n_logistics: int = 2_000,
    seed: int = 42,
    start_time: datetime = _DEFAULT_START_TIME,
    duration: timedelta = timedelta(days=90),
) -> dict[str, DataFrame]:
    """Generate the four base tables, keyed by table name.

    Sellers and warehouses are loaded at ``start_time``; orders and transport legs are spread over ``duration``.
    Bank accounts are unique per seller; use ``inject_rings`` to add shared accounts.
    """
    seller_ids = range(1, n_sellers + 1)
    warehouse_ids = range(10 * n_sellers + 1, 10 * n_sellers + 1 + n_warehouses)

    def random_timestamp(rng: _RandomColumnGenerator) -> Column:
        return F.timestamp_seconds(
            F.unix_seconds(instant(start_time))
            + rng.below("time", int(duration.total_seconds()))
        )

    rng = _RandomColumnGenerator(seed, SELLERS)
    letters = [rng.one_of(f"tax_letter/{i}", ascii_uppercase) for i in range(2)]
    tax_number = F.format_string(
        TAX_NUMBER_FORMAT, *letters, rng.below("tax", 10**8), rng.below("check", 10)
    )
    sellers = spark.range(seller_ids.start, seller_ids.stop).select(
        F.col("id").alias("node_id"),
        F.concat_ws(
            " ",
            rng.one_of("home", CITIES),
            rng.one_of("trade", PRODUCT_CATEGORIES),
            "id",
        ).alias("seller_name"),
        rng.one_of("platform", PLATFORMS).alias("platform"),
        rng.one_of("city", CITIES).alias("city"),
        tax_number.alias("gst_number"),
        F.format_string("ACCT%014d", "id").alias("bank_account"),
        F.round(rng.beta("return_rate", *RETURN_RATE_BETA), 4).alias("return_rate"),
        rng.within("age", REGISTRATION_DAYS).alias("reg_days_ago"),
        rng.flag("fraud", FRAUD_SHARE).alias("fraud_flag"),
        instant(start_time).alias("loaded_at"),
    )

    rng = _RandomColumnGenerator(seed, WAREHOUSES)
    city = rng.one_of("city", CITIES)
    warehouses = spark.range(n_warehouses).select(
        (warehouse_ids.start + F.col("id")).alias("node_id"),
        F.format_string(
            WAREHOUSE_NAME_FORMAT, F.upper(F.substring(city, 1, 3)), "id"
        ).alias("warehouse_name"),
        city.alias("city"),
        F.format_string("%06d", rng.below("pin_code", 10**6)).alias("pin_code"),
        instant(start_time).alias("loaded_at"),
    )

    rng = _RandomColumnGenerator(seed, ORDERS)
    orders = spark.range(n_orders).select(
        rng.within("source", seller_ids).alias("source_node_id"),
        rng.within("target", warehouse_ids).alias("target_node_id"),
        F.format_string(ORDER_ID_FORMAT, "id").alias("order_id"),
        F.round(rng.log_normal("value", *ORDER_VALUE_LOG_NORMAL), 2).alias(
            "order_value"
        ),
        rng.weighted("delay", DELIVERY_DELAY_DISTRIBUTION).alias("delivery_delay"),
        rng.flag("return", RETURN_SHARE).alias("return_claimed"),
        rng.flag("deviation", DEVIATION_SHARE).alias("route_deviation"),
        random_timestamp(rng).alias("ordered_at"),
        random_timestamp(rng).alias("loaded_at"),
    )

    rng = _RandomColumnGenerator(seed, LOGISTICS)
    logistics = spark.range(n_logistics).select(
        rng.within("source", warehouse_ids).alias("source_node_id"),
        rng.within("target", warehouse_ids).alias("target_node_id"),
        rng.one_of("courier", COURIERS).alias("courier"),
        rng.within("transit", TRANSIT_DAYS).alias("transit_days"),
        rng.weighted("losses", LOSS_COUNT_DISTRIBUTION).alias("loss_count"),
        random_timestamp(rng).alias("loaded_at"),
    )
    return {
        SELLERS: sellers,
        WAREHOUSES: warehouses,
        ORDERS: orders,
        LOGISTICS: logistics,
    }


def inject_rings(
    sellers: DataFrame, n_rings: int = 10, ring_size: int = 5, seed: int = 42
) -> DataFrame:
    """Inject disjoint fraud rings by setting a new shared bank account and the fraud flag on all their sellers' rows.

    Adding known rings to real data allows detection and alerting to be tested end to end.
    """
    random_order = [F.xxhash64(F.lit(seed), "node_id"), "node_id"]
    members = get_top_k_rows(
        sellers.select("node_id").distinct(),
        random_order,
        n_rings * ring_size,
        "_place",
    )
    ring_assignments = members.selectExpr(
        "node_id", f"(_place - 1) DIV {ring_size} AS _ring"
    )
    in_ring = F.col("_ring").isNotNull()
    column_overrides = {
        "bank_account": F.when(
            in_ring, F.format_string("RING%014d", "_ring")
        ).otherwise(F.col("bank_account")),
        "fraud_flag": F.when(in_ring, 1).otherwise(F.col("fraud_flag")),
    }
    joined_df = lookup_join(
        sellers, ring_assignments, "node_id", "left", lookup_count=n_rings * ring_size
    )
    return joined_df.withColumns(column_overrides).select(sellers.columns)
