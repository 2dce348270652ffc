"""Input table schemas and schema validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
LOCAL_TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a table does not have the columns or types that a job requires."""


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The claim fields used in letters, and therefore the fields that a claim change can update.
CLAIM_DETAILS = {
    "claim_number": STRING,
    "policy_number": STRING,
    "loss_date": DATE,
    "insured_name": STRING,
}
AMOUNT_COLUMNS = ("limit1", "limit2", "limit3", "deductible")

INPUT_SCHEMAS = {
    "claims": schema_of(claim_id=LONG, **CLAIM_DETAILS),
    "vehicles": schema_of(
        claim_id=LONG, vin=STRING, model_year=INT, make=STRING, model=STRING
    ),
    "coverages": schema_of(
        policy_number=STRING,
        vin=STRING,
        coverage_type=STRING,
        **dict.fromkeys(AMOUNT_COLUMNS, LONG),
        state=STRING,
    ),
    "letter_requests": schema_of(
        request_id=LONG,
        requested_at=LOCAL_TIME,
        claim_number=STRING,
        letter_type=STRING,
        recipient=STRING,
        delivery=STRING,
        adjuster_id=LONG,
        received_at=LOCAL_TIME,
    ),
    "queued_emails": schema_of(request_id=LONG, queued_at=LOCAL_TIME, recipient=STRING),
    "claim_changes": schema_of(
        change_id=LONG,
        claim_id=LONG,
        changed_at=LOCAL_TIME,
        received_at=LOCAL_TIME,
        is_deleted=BOOLEAN,
        **CLAIM_DETAILS,
    ),
    "claim_extracts": schema_of(
        extract_row_id=LONG,
        run_id=LONG,
        claim_number=STRING,
        policy_number=STRING,
        loss_date=STRING,
        insured_name=STRING,
    ),
    "coverage_feed": schema_of(line_id=LONG, file_name=STRING, line_text=STRING),
    "sync_runs": schema_of(
        run_id=LONG, source_name=STRING, started_at=LOCAL_TIME, fetch_ok=BOOLEAN
    ),
    "letter_templates": schema_of(
        letter_type=STRING, subject=STRING, body=STRING, vehicle_line=STRING
    ),
    "wording_rules": schema_of(
        rule_id=LONG,
        state=STRING,
        lead_text=STRING,
        measure_name=STRING,
        is_optional=BOOLEAN,
    ),
}


def resolve_schema(table: str, source_schema: StructType) -> StructType:
    """Validate an input table's source schema and return the schema to read it with.

    Decimal amounts keep their type, since letters print them at their original scale. String and
    floating-point amounts are rejected: strings would sort lexicographically and floats would print
    in scientific notation.
    """
    declared_schema = INPUT_SCHEMAS[table]
    source_types = {field.name.lower(): field.dataType for field in source_schema}
    if missing := [name for name in declared_schema.names if name not in source_types]:
        raise SchemaError(f"table {table} lacks the column(s) {', '.join(missing)}")

    resolved_types = {field.name: field.dataType for field in declared_schema}
    for name in AMOUNT_COLUMNS if table == "coverages" else ():
        if isinstance(source_types[name], DecimalType):
            resolved_types[name] = source_types[name]
        elif not isinstance(source_types[name], IntegralType):
            raise SchemaError(
                f"{table}.{name} must be an integer or a decimal, not {source_types[name].simpleString()}"
            )
    return schema_of(**resolved_types)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with null and rejecting unknown ones."""
    input_columns = set(df.columns)
    if unknown := input_columns - set(schema.names):
        raise SchemaError(f"the table has no column(s) {', '.join(sorted(unknown))}")
    values = [
        column_named(name) if name in input_columns else F.lit(None)
        for name in schema.names
    ]
    return df.select(
        *(v.cast(f.dataType).alias(f.name) for v, f in zip(values, schema))
    )


def column_named(name: str) -> Column:
    """Return a column by its exact name, backtick-quoted to allow dots and spaces."""
    return F.col(f"`{name.replace('`', '``')}`")
