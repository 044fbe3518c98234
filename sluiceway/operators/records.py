"""Parse API response bodies into typed records in the JVM, without shuffling the bodies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from sluiceway.functions import strict_json
from sluiceway.functions.numbers import parse_money
from sluiceway.functions.planning import prevent_inlining
from sluiceway.schemas import (
    TRANSACTION_FIELDS,
    LONG,
    MONEY,
    STRING,
    TIMESTAMP_NTZ,
    TRANSACTION,
)

# Maps each column type to the VARIANT type prefixes accepted for unquoted JSON values and the
# regex that JSON strings must match. The value must also be castable to the column type.
_ACCEPTED_FORMATS = {
    STRING: ((), None),
    LONG: (("BIGINT",), r"\A[0-9]+\z"),
    MONEY: (("BIGINT", "DECIMAL"), r"\A-?[0-9]+(\.[0-9]+)?\z"),
    TIMESTAMP_NTZ: (
        (),
        r"\A(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?Z?)?\z",
    ),
}


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Replace each response's ``body`` with its parsed envelope fields.

    ``is_ok`` is true if the status is 200 and the body is a well-formed JSON object.
    ``total_pages`` is the reported page count, or 1 if that is missing or not an integer.
    ``records`` and ``record_count`` are the data array and its length.
    """
    strict_json.allow_duplicate_keys(responses.sparkSession)
    document = F.col("_document")
    reported_pages = strict_json.get_integer(
        strict_json.get_field(document, "meta.total_pages", "variant")
    )

    def get_data_array(element_type: str) -> Column:
        return F.when(
            F.col("is_ok"),
            strict_json.get_field(document, "data", f"array<{element_type}>"),
        )

    parsed_body = F.when(
        F.col("http_status") == 200, strict_json.parse_document(F.col("body"))
    )
    return (
        responses.withColumn("_document", parsed_body)
        .withColumn("is_ok", strict_json.is_object(document))
        .withColumns(
            {
                "total_pages": F.coalesce(reported_pages, F.lit(1)),
                "records": get_data_array("variant"),
                # Read the elements as booleans to count them without copying them.
                "record_count": F.coalesce(
                    F.array_size(get_data_array("boolean")), F.lit(0)
                ).cast(LONG),
            }
        )
        .drop("body", "_document")
    )


def explode_records(envelopes: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode the data array into one row per element, with ``record_index`` and a VARIANT ``record``.

    If ``keep_empty`` is set, a response with no records yields one row with a null index.
    """
    # An inner explode makes Spark add a filter on the array, which would parse each body again.
    records = envelopes.select(
        "*", F.posexplode_outer("records").alias("record_index", "record")
    )
    records = records.drop("records")
    return records if keep_empty else records.filter(F.col("record_index").isNotNull())


def extract_raw_records(responses: DataFrame) -> DataFrame:
    """Return each record from successful responses as JSON text, along with its JSON type."""
    record = F.col("record")
    return explode_records(parse_envelopes(responses)).select(
        "response_id",
        "record_index",
        "page",
        "total_pages",
        strict_json.kind(record).alias("json_type"),
        strict_json.to_json_text(record).alias("record"),
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Cast the seven transaction fields to their schema types and flag invalid records.

    ``reason`` is null for accepted records, otherwise ``not_object``, ``missing_key`` or ``bad_value``,
    with the first offending field in ``field_name``. Explicit JSON nulls are valid field values.
    ``record`` holds the JSON text for rejected records and is null otherwise.
    """
    raw_df = records.withColumn(
        "_sent", strict_json.extract_fields(F.col("record"), TRANSACTION_FIELDS)
    )
    type_cols = {
        f"_kind_{name}": F.schema_of_variant(f"_sent.{name}")
        for name in TRANSACTION_FIELDS
    }
    text_cols = {
        f"_text_{name}": F.expr(
            f"IF(_kind_{name} = 'STRING', string(_sent.{name}), NULL)"
        )
        for name in TRANSACTION_FIELDS
    }
    text_cols["_wide_amount"] = strict_json.get_wide_number(F.col("_sent.amount"))
    typed_df = (
        raw_df.withColumns(type_cols)
        .withColumns(text_cols)
        .withColumns({f.name: _cast_field(f) for f in TRANSACTION})
    )

    def find_first_field(condition: str) -> Column:
        return F.expr(
            "CASE "
            + " ".join(
                f"WHEN {condition.format(name)} THEN '{name}'"
                for name in TRANSACTION_FIELDS
            )
            + " END"
        )

    is_object = strict_json.is_extracted_object(F.col("_sent"))
    missing_field = find_first_field("_kind_{0} IS NULL")
    invalid_field = find_first_field("{0} IS NULL AND _kind_{0} != 'VOID'")
    reason = (
        F.when(~is_object, "not_object")
        .when(missing_field.isNotNull(), "missing_key")
        .when(invalid_field.isNotNull(), "bad_value")
    )
    return (
        typed_df.withColumn(
            "field_name", F.when(is_object, F.coalesce(missing_field, invalid_field))
        )
        .withColumn("reason", prevent_inlining(reason))
        .withColumn(
            "record",
            F.when(F.isnotnull("reason"), strict_json.to_json_text(F.col("record"))),
        )
        .drop("_sent", *type_cols, *text_cols)
    )


def _cast_field(field: StructField) -> Column:
    """Cast a field to its column type, returning null for JSON nulls and invalid values."""
    name = field.name
    sql_type = field.dataType.simpleString()
    type_prefixes, pattern = _ACCEPTED_FORMATS[field.dataType]
    text_expr = (
        f"IF(_text_{name} RLIKE r'{pattern}', _text_{name}, NULL)"
        if pattern
        else f"_text_{name}"
    )
    casts = [F.expr(f"try_cast({text_expr} AS {sql_type})")]
    for prefix in type_prefixes:
        casts.append(
            F.expr(
                f"IF(startswith(_kind_{name}, '{prefix}'), try_cast(_sent.{name} AS {sql_type}), NULL)"
            )
        )
    if field.dataType == MONEY:
        casts.append(
            F.when(F.isnotnull(f"_wide_{name}"), parse_money(F.col(f"_wide_{name}")))
        )
    return F.coalesce(*casts)


def validate_responses(responses: DataFrame) -> DataFrame:
    """Parse and validate all records. A response with no records yields one row with a null index."""
    return validate_records(
        explode_records(
            parse_envelopes(responses).drop("record_count"), keep_empty=True
        )
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated.filter(F.col("reason").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation."""
    return validated.filter(
        F.col("reason").isNotNull() & F.col("record_index").isNotNull()
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count records per run, top-level field and JSON type, flagging new field/type combinations."""
    entry = F.explode(strict_json.object_to_map(F.col("record"))).alias(
        "field_name", "value"
    )
    entries = explode_records(parse_envelopes(responses)).select("run_id", entry)
    counts = entries.groupBy(
        "run_id", "field_name", strict_json.kind(F.col("value")).alias("json_type")
    ).agg(F.count("*").alias("record_count"))
    first_run = F.min("run_id").over(Window.partitionBy("field_name", "json_type"))
    return counts.withColumns(
        {
            "is_expected": F.col("field_name").isin(*TRANSACTION_FIELDS),
            "is_new": F.col("run_id") == first_run,
        }
    )
