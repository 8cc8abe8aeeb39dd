"""Warehouse table definitions: columns, types, maximum lengths and keys.

Type conversion, deduplication, constraint checks and storage are all driven by these definitions, so a new
column or extract only needs to be added here.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column
from pyspark.sql.functions import col, lower

from tillmart.functions import conversion
from tillmart.functions.arithmetic import MONEY

COORDINATE_TYPE = "decimal(10,7)"


@dataclass(frozen=True)
class Field:
    """A column definition. ``parse`` converts the raw string; ``spelt`` is the source column name, if different."""

    name: str
    type: str
    parse: Callable[[Column], Column] = conversion.unchanged
    width: int | None = None
    required: bool = False
    spelt: str | None = None

    @property
    def raw_name(self) -> str:
        return self.spelt or self.name

    @cached_property
    def from_raw(self) -> Column:
        """The expression that parses the raw column. Cached because it is not bound to a DataFrame or session."""
        return self.parse(col(self.raw_name))


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must exist in a column of the ``parent`` table."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Table:
    """A table definition. If ``deduplicated`` is set, cleaning keeps one row per key; otherwise duplicates remain."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    deduplicated: bool = False
    key_ignores_case: bool = False
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def required(self) -> list[str]:
        """The non-nullable columns: those marked as required, plus the primary key and unique columns."""
        return [
            field.name
            for field in self.fields
            if field.required or field.name in self.key + self.unique
        ]

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def raw_columns(self) -> list[str]:
        return [field.raw_name for field in self.fields]

    @property
    def raw_schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.raw_columns)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def up_to(self, column: str) -> Table:
        """Return a copy with only the columns up to and including ``column``."""
        return replace(self, fields=self.fields[: self.columns.index(column) + 1])

    def keys_only(self) -> Table:
        """Return a copy with only the primary key and unique columns."""
        return replace(self, fields=tuple(map(self.field, self.key + self.unique)))

    def key_from_raw(self) -> list[Column]:
        """Return the key expressions for a raw row, normalized for comparison."""
        key_exprs = [self.field(name).from_raw for name in self.key]
        return (
            [lower(expr) for expr in key_exprs] if self.key_ignores_case else key_exprs
        )


_id = partial(Field, type="string", width=32)
_text = partial(Field, type="string", parse=conversion.clean_text)
_int = partial(Field, type="int", parse=conversion.to_int)
_smallint = partial(Field, type="smallint")
_money = partial(
    Field, type=MONEY, parse=partial(conversion.to_decimal, decimal_type=MONEY)
)
_coordinate = partial(
    Field,
    type=COORDINATE_TYPE,
    parse=partial(conversion.to_decimal, decimal_type=COORDINATE_TYPE),
)
_timestamp = partial(Field, type="timestamp_ntz", parse=conversion.to_timestamp)
_date = partial(Field, type="date", parse=conversion.to_date)
_surrogate_key = partial(Field, type="bigint")
_flag = partial(Field, type="boolean", required=True)


def _mark_required(*fields: Field) -> tuple[Field, ...]:
    return tuple(replace(field, required=True) for field in fields)


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


# The nine source extracts, with columns in file order and the types and maximum lengths of the typed layer.
EXTRACTS = _index_by_name(
    Table(
        "customers",
        (
            _id("customer_id"),
            _id("customer_unique_id"),
            _int("customer_zip_code_prefix"),
            _text("customer_city", width=200),
            _text("customer_state", width=2),
        ),
        key=("customer_id",),
        deduplicated=True,
    ),
    Table(
        "sellers",
        (
            _id("seller_id"),
            _int("seller_zip_code_prefix"),
            _text("seller_city", width=200),
            _text("seller_state", width=2),
        ),
        key=("seller_id",),
        deduplicated=True,
    ),
    Table(
        "products",
        (
            _id("product_id"),
            _text("product_category_name", width=200),
            _int("product_name_length", spelt="product_name_lenght"),
            _int("product_description_length", spelt="product_description_lenght"),
            _int("product_photos_qty"),
            _int("product_weight_g"),
            _int("product_length_cm"),
            _int("product_height_cm"),
            _int("product_width_cm"),
        ),
        key=("product_id",),
        deduplicated=True,
    ),
    Table(
        "category_translation",
        (
            _text("product_category_name", width=200),
            _text("product_category_name_english", width=200),
        ),
        key=("product_category_name",),
        deduplicated=True,
        key_ignores_case=True,
    ),
    Table(
        "orders",
        (
            _id("order_id"),
            _id("customer_id"),
            _text("order_status", width=50),
            _timestamp("order_purchase_timestamp"),
            _timestamp("order_approved_at"),
            _timestamp("order_delivered_carrier_date"),
            _timestamp("order_delivered_customer_date"),
            _date("order_estimated_delivery_date"),
        ),
        key=("order_id",),
        deduplicated=True,
    ),
    Table(
        "order_items",
        (
            _id("order_id"),
            _int("order_item_id"),
            _id("product_id"),
            _id("seller_id"),
            _timestamp("shipping_limit_date"),
            _money("price"),
            _money("freight_value"),
        ),
        key=("order_id", "order_item_id"),
    ),
    Table(
        "order_payments",
        (
            _id("order_id"),
            _int("payment_sequential"),
            _text("payment_type", width=50),
            _int("payment_installments"),
            _money("payment_value"),
        ),
        key=("order_id", "payment_sequential"),
    ),
    Table(
        "order_reviews",
        (
            _id("review_id"),
            _id("order_id"),
            _smallint("review_score", parse=conversion.to_unsigned_byte),
            _text("review_comment_title", width=500),
            _text("review_comment_message", width=2000),
            _timestamp("review_creation_date"),
            _timestamp("review_answer_timestamp"),
        ),
        key=("review_id",),
        deduplicated=True,
    ),
    Table(
        "geolocation",
        (
            _int("geolocation_zip_code_prefix"),
            _coordinate("geolocation_lat"),
            _coordinate("geolocation_lng"),
            _text("geolocation_city", width=200),
            _text("geolocation_state", width=2),
        ),
    ),
)

# The order change log: a log position and two timestamps, followed by the full order record after the change.
ORDER_UPDATES_SCHEMA = f"update_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, {EXTRACTS['orders'].raw_schema}"

# Incremental file deliveries (one complete CSV file per row) and the datasets that support them.
DELIVERIES_SCHEMA = (
    "file_name string, dataset string, arrived_at timestamp_ntz, file_text string"
)
DELIVERED_DATASETS = ("customers", "order_payments", "order_reviews")

_CUSTOMER_FK = ForeignKey("customer_key", "dim_customer", "customer_key")

# The star schema. Facts also store business keys, because surrogate keys are not stable across loads.
STAR_TABLES = _index_by_name(
    Table(
        "dim_customer",
        (_surrogate_key("customer_key"), *EXTRACTS["customers"].fields),
        key=("customer_key",),
        unique=("customer_id",),
    ),
    Table(
        "dim_seller",
        (_surrogate_key("seller_key"), *EXTRACTS["sellers"].fields),
        key=("seller_key",),
        unique=("seller_id",),
    ),
    Table(
        "dim_product",
        (
            _surrogate_key("product_key"),
            _id("product_id"),
            _text("product_category_name", width=200),
            _text("product_category_english", width=200),
            _int("product_weight_g"),
            _int("product_length_cm"),
            _int("product_height_cm"),
            _int("product_width_cm"),
        ),
        key=("product_key",),
        unique=("product_id",),
    ),
    Table(
        "dim_date",
        _mark_required(
            _int("date_key"),
            _date("date"),
            _smallint("year"),
            _smallint("quarter"),
            _smallint("month"),
            _text("month_name", width=20),
            _smallint("day"),
            _smallint("day_of_week"),
            _text("day_name", width=20),
            _flag("is_weekend"),
        ),
        key=("date_key",),
    ),
    Table(
        "fact_orders",
        (
            _id("order_id"),
            _surrogate_key("customer_key"),
            _id("customer_id"),
            _int("purchase_date_key"),
            _int("approved_date_key"),
            _int("delivered_customer_date_key"),
            _int("estimated_delivery_date_key"),
            _text("order_status", width=50),
            _flag("is_completed"),
            _flag("is_canceled"),
            _int("delivery_days"),
            _int("approval_hours"),
        ),
        key=("order_id",),
        foreign_keys=(
            _CUSTOMER_FK,
            ForeignKey("purchase_date_key", "dim_date", "date_key"),
        ),
    ),
    Table(
        "fact_order_items",
        (
            _id("order_id"),
            _int("order_item_id"),
            _surrogate_key("customer_key"),
            _surrogate_key("product_key"),
            _surrogate_key("seller_key"),
            _id("customer_id"),
            _id("product_id"),
            _id("seller_id"),
            _int("ship_limit_date_key"),
            _money("price"),
            _money("freight_value"),
            Field("line_total", "decimal(19,2)"),
        ),
        key=("order_id", "order_item_id"),
        foreign_keys=(
            _CUSTOMER_FK,
            ForeignKey("product_key", "dim_product", "product_key"),
            ForeignKey("seller_key", "dim_seller", "seller_key"),
        ),
    ),
    Table(
        "fact_payments",
        (
            _id("order_id"),
            _int("payment_sequential"),
            _surrogate_key("customer_key"),
            _id("customer_id"),
            _text("payment_type", width=50),
            _int("payment_installments"),
            _money("payment_value"),
        ),
        key=("order_id", "payment_sequential"),
        foreign_keys=(_CUSTOMER_FK,),
    ),
)

PAYMENT_LEDGER = "payment_ledger"

SNAPSHOT = Table(
    "customer_segmentation_snapshot",
    (
        _date("snapshot_date"),
        _surrogate_key("customer_key"),
        Field("customer_id", "string"),
        _int("recency_days"),
        _int("frequency_orders"),
        _money("monetary_value"),
        _money("aov"),
        _smallint("r_score"),
        _smallint("f_score"),
        _smallint("m_score"),
        _int("rfm_code"),
        _text("segment_name", width=50),
    ),
    key=("snapshot_date", "customer_key"),
)
