"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_LONG = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SELLERS = "sellers"
WAREHOUSES = "warehouses"
ORDERS = "seller_orders"
LOGISTICS = "logistics"
ALERT_LOG = "fraud_alert_log"
CASE_OUTCOMES = "case_outcomes"

BASE_TABLES = (SELLERS, WAREHOUSES, ORDERS, LOGISTICS)

SCHEMAS = {
    SELLERS: _build_schema(
        node_id=_LONG,
        seller_name=_STRING,
        platform=_STRING,
        city=_STRING,
        gst_number=_STRING,
        bank_account=_STRING,
        return_rate=_DOUBLE,
        reg_days_ago=_LONG,
        fraud_flag=_LONG,
        loaded_at=_TIMESTAMP,
    ),
    WAREHOUSES: _build_schema(
        node_id=_LONG,
        warehouse_name=_STRING,
        city=_STRING,
        pin_code=_STRING,
        loaded_at=_TIMESTAMP,
    ),
    ORDERS: _build_schema(
        source_node_id=_LONG,
        target_node_id=_LONG,
        order_id=_STRING,
        order_value=_DOUBLE,
        delivery_delay=_LONG,
        return_claimed=_LONG,
        route_deviation=_LONG,
        ordered_at=_TIMESTAMP,
        loaded_at=_TIMESTAMP,
    ),
    LOGISTICS: _build_schema(
        source_node_id=_LONG,
        target_node_id=_LONG,
        courier=_STRING,
        transit_days=_LONG,
        loss_count=_LONG,
        loaded_at=_TIMESTAMP,
    ),
    ALERT_LOG: _build_schema(
        alert_time=_TIMESTAMP,
        seller_node_id=_LONG,
        seller_name=_STRING,
        risk_score=_DOUBLE,
        risk_level=_STRING,
        city=_STRING,
        platform=_STRING,
        wcc_entity=_LONG,
        louvain_community=_LONG,
        alert_type=_STRING,
    ),
    CASE_OUTCOMES: _build_schema(
        case_id=_LONG,
        seller_node_id=_LONG,
        closed_at=_TIMESTAMP,
        confirmed_fraud=_LONG,
    ),
}


class SchemaMismatchError(ValueError):
    """Raised when column names or types do not match the target table's schema."""


def validate_schema(schema: StructType, table: str) -> None:
    """Raise ``SchemaMismatchError`` listing every difference from the table's schema. Column order is ignored."""
    expected = {field.name: field.dataType.simpleString() for field in SCHEMAS[table]}
    actual = {field.name: field.dataType.simpleString() for field in schema}
    errors = [f"{name} is missing" for name in expected if name not in actual]
    errors += [f"{name} is not a column" for name in actual if name not in expected]
    errors += [
        f"{name} is {dtype}, not {expected[name]}"
        for name, dtype in actual.items()
        if expected.get(name, dtype) != dtype
    ]
    if errors:
        raise SchemaMismatchError(f"Rows do not fit table {table}: {'; '.join(errors)}")
