"""Schemas for the dimension, fact and control tables. Source entity schemas are derived from their fields."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.functions.numbers import AMOUNT_TYPE

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


ROW_ID = build_schema(id=LONG)

DIM_CUSTOMER = build_schema(
    customer_key=LONG,
    customer_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    age=INT,
    gender=TEXT,
    city=TEXT,
    state=TEXT,
)

CUSTOMER_VERSION = build_schema(
    build_schema(customer_id=TEXT, version_number=INT),
    DIM_CUSTOMER[2:],
    valid_from=TIME,
    valid_to=TIME,
    is_current=BooleanType(),
)

DIM_PRODUCT = build_schema(
    product_key=LONG, product_id=TEXT, product_name=TEXT, category=TEXT, brand=TEXT
)

SALE = build_schema(
    transaction_id=TEXT,
    customer_key=LONG,
    product_key=LONG,
    quantity=INT,
    unit_price=DecimalType(12, 2),
    transaction_date=DATE,
    amount=AMOUNT_TYPE,
)

FACT_SALES = build_schema(build_schema(sale_key=LONG), SALE)

FINDING = build_schema(
    table_name=TEXT,
    record_id=TEXT,
    field_name=TEXT,
    issue_type=TEXT,
    original_value=TEXT,
    cleaned_value=TEXT,
    severity_level=TEXT,
)

AUDIT = build_schema(
    build_schema(audit_run_id=TEXT), FINDING, audit_timestamp=TIME, process_name=TEXT
)

SUMMARY = build_schema(
    audit_run_id=TEXT,
    table_name=TEXT,
    total_records=LONG,
    clean_records=LONG,
    issues_found=LONG,
    critical_issues=LONG,
    high_issues=LONG,
    medium_issues=LONG,
    low_issues=LONG,
    data_quality_percentage=DecimalType(5, 2),
    audit_timestamp=TIME,
)

LOG_ENTRY = build_schema(
    ROW_ID,
    process_name=TEXT,
    status=TEXT,
    start_time=TIME,
    end_time=TIME,
    records_processed=LONG,
    error_message=TEXT,
    created_timestamp=TIME,
)

CONTROL_LOG = build_schema(
    LOG_ENTRY, audit_run_id=TEXT, run_time=TIME, audit_order=TEXT
)
