"""Schemas for the raw tables and the cleaned orders table."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
AMOUNT = DecimalType(18, 2)
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when an input column is missing or has an unexpected type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns from ``name=type`` keyword arguments."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_SCHEMAS = {
    "customers": build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=LONG,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "geolocation": build_schema(
        geolocation_zip_code_prefix=LONG, geolocation_lat=DOUBLE, geolocation_lng=DOUBLE
    ),
    "market_orders": build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIME,
        order_approved_at=TIME,
        order_delivered_carrier_date=TIME,
        order_delivered_customer_date=TIME,
        order_estimated_delivery_date=TIME,
    ),
    "order_items": build_schema(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIME,
        price=AMOUNT,
        freight_value=AMOUNT,
    ),
    "order_payments": build_schema(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=AMOUNT,
    ),
    "order_reviews": build_schema(
        row_seq=LONG,
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIME,
        review_answer_timestamp=TIME,
    ),
    "products": build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=DOUBLE,
        product_description_lenght=DOUBLE,
        product_photos_qty=DOUBLE,
        product_weight_g=DOUBLE,
        product_length_cm=DOUBLE,
        product_height_cm=DOUBLE,
        product_width_cm=DOUBLE,
    ),
    "sellers": build_schema(
        seller_id=TEXT, seller_zip_code_prefix=LONG, seller_city=TEXT, seller_state=TEXT
    ),
    "category_translation": build_schema(
        product_category_name=TEXT, product_category_name_english=TEXT
    ),
}

# Incremental exports of order rows, with the order columns as unparsed strings.
ORDER_UPDATES = build_schema(
    update_seq=LONG, **dict.fromkeys(RAW_SCHEMAS["market_orders"].names, TEXT)
)

INPUT_SCHEMAS = {**RAW_SCHEMAS, "order_updates": ORDER_UPDATES}

CLEAN_ORDERS = build_schema(
    customer_id=TEXT,
    customer_unique_id=TEXT,
    customer_zip_code_prefix=LONG,
    customer_city=TEXT,
    customer_state=TEXT,
    customer_geolocation_lat=DOUBLE,
    customer_geolocation_lng=DOUBLE,
    order_id=TEXT,
    order_status=TEXT,
    order_purchase_timestamp=TIME,
    order_approved_at=TIME,
    order_delivered_carrier_date=TIME,
    order_delivered_customer_date=TIME,
    order_estimated_delivery_date=TIME,
    product_id=ArrayType(TEXT),
    seller_id=ArrayType(TEXT),
    shipping_limit_date=TIME,
    nb_items=INT,
    total_price=AMOUNT,
    total_freight_value=AMOUNT,
    mean_price=DOUBLE,
    mean_freight_value=DOUBLE,
    preferred_product_category_name=TEXT,
    mean_product_name_length=DOUBLE,
    mean_product_description_length=DOUBLE,
    mean_product_photos_qty=DOUBLE,
    mean_product_weight_g=DOUBLE,
    mean_product_length_cm=DOUBLE,
    mean_product_height_cm=DOUBLE,
    mean_product_width_cm=DOUBLE,
    review_id=TEXT,
    review_score=INT,
    review_comment_title=TEXT,
    review_comment_message=TEXT,
    review_creation_date=TIME,
    review_answer_timestamp=TIME,
    nb_payments=INT,
    preferred_payment_type=TEXT,
    mean_payment_installments=INT,
    total_payment_value=AMOUNT,
    mean_payment_value=DOUBLE,
    max_payment_value=AMOUNT,
    min_payment_value=AMOUNT,
)

REVIEW_COLUMNS = [name for name in CLEAN_ORDERS.names if name.startswith("review_")]
DELIVERY_COLUMNS = ["order_delivered_carrier_date", "order_delivered_customer_date"]
# Nulls in these columns are structural: they mean "did not happen" rather than "unknown".
STRUCTURAL_COLUMNS = [*DELIVERY_COLUMNS, *REVIEW_COLUMNS]


def get_columns_of_type(schema: StructType, type_class: type[DataType]) -> list[str]:
    """Return the names of columns whose type is a ``type_class``, such as ``NumericType``."""
    return [field.name for field in schema if isinstance(field.dataType, type_class)]


def check_schema(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` for missing columns or type mismatches. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
