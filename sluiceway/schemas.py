"""Schemas for every table the library reads or writes. All timestamps are timezone-naive."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)


def columns(*parts: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of existing schemas, followed by fields given as keyword arguments."""
    base_fields = [field for schema in parts for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


TRANSACTION = columns(
    transaction_id=STRING,
    user_id=LONG,
    product_category=STRING,
    amount=MONEY,
    currency=STRING,
    transaction_date=TIMESTAMP_NTZ,
    status=STRING,
)
TRANSACTION_FIELDS = tuple(TRANSACTION.names)

RUNS = columns(
    run_id=LONG,
    dag_execution_id=STRING,
    as_of=TIMESTAMP_NTZ,
    critical_suite=STRING,
    warning_suite=STRING,
)
SUITES = columns(suite_name=STRING, body=STRING)
MASKING_RULES = columns(rule_set=STRING, body=STRING)

PAGE_KEY = columns(run_id=LONG, feed_id=LONG, page=INT)
RESPONSES = columns(
    columns(response_id=LONG),
    PAGE_KEY,
    attempt=INT,
    http_status=INT,
    fetched_at=TIMESTAMP_NTZ,
    body=STRING,
)
PAGE_RANGES = columns(run_id=LONG, feed_id=LONG, first_page=LONG, last_page=LONG)
RECORD_KEY = columns(PAGE_KEY, record_index=INT)
LOADED_RECORDS = columns(RECORD_KEY, TRANSACTION, ingested_at=TIMESTAMP_NTZ)
REJECTED_RECORDS = columns(
    RECORD_KEY, response_id=LONG, reason=STRING, field_name=STRING, record=STRING
)
INGEST_METRICS = columns(
    run_id=LONG,
    records_inserted=LONG,
    errors=LONG,
    pages_processed=LONG,
    failed_pages=LONG,
    rejected_records=LONG,
)

STAGED = columns(
    columns(src_seq=LONG, run_id=LONG), TRANSACTION, ingested_at=TIMESTAMP_NTZ
)
PUBLISHED = columns(
    TRANSACTION,
    ingested_at=TIMESTAMP_NTZ,
    data_quality_score=DOUBLE,
    processed_at=TIMESTAMP_NTZ,
)
# The production table also stores row provenance when the source batch provides it.
PROVENANCE = columns(run_id=LONG, src_seq=LONG)
PRODUCTION = columns(PUBLISHED, PROVENANCE)

STANDARDISED = columns(PUBLISHED, transaction_day=DATE)
HISTORY_VALUES = columns(
    user_txn_seq=LONG,
    user_running_amount=MONEY_TOTAL,
    prev_amount=MONEY,
    days_since_prev=LONG,
)
ENRICHED = columns(STANDARDISED, HISTORY_VALUES)
FACT = select_fields(
    ENRICHED,
    "transaction_id",
    "user_id",
    "product_category",
    "currency",
    "transaction_day",
    "amount",
    "data_quality_score",
    *HISTORY_VALUES.names,
)
USERS = columns(
    user_id=LONG,
    txn_count=LONG,
    total_amount=MONEY_TOTAL,
    avg_amount=DOUBLE,
    first_day=DATE,
    last_day=DATE,
    n_categories=LONG,
)

VALIDATION_LOG = columns(
    table_name=STRING,
    expectation_suite_name=STRING,
    total_records=LONG,
    failed_records=LONG,
    success_rate=DOUBLE,
    critical_failures=ArrayType(STRING),
    blocking_triggered=BOOLEAN,
    validated_at=TIMESTAMP_NTZ,
)
FRESHNESS_LOG = columns(
    table_name=STRING,
    expected_arrival_time=TIMESTAMP_NTZ,
    actual_arrival_time=TIMESTAMP_NTZ,
    lag_hours=DOUBLE,
    status=STRING,
    threshold_minutes=INT,
    checked_at=TIMESTAMP_NTZ,
)
LINEAGE_ENTRY = columns(
    lineage_type=STRING,
    node_id=STRING,
    node_name=STRING,
    node_type=STRING,
    schema_name=STRING,
    table_name=STRING,
    description=STRING,
    source_id=STRING,
    target_id=STRING,
    transformation=STRING,
)
LINEAGE_LOG = columns(
    columns(dag_execution_id=STRING, dag_id=STRING),
    LINEAGE_ENTRY,
    recorded_at=TIMESTAMP_NTZ,
)
