"""Parse response bodies into typed, validated records."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.bodies import parse_raw_records
from tradeloom.functions.values import parse_value
from tradeloom.schemas import POLL_KEY, Field, RecordSchema, Table

QUARANTINE = Table(
    "quarantine",
    "feed string, cycle int, account_ord bigint, response_id bigint, pos int, record_key bigint, "
    "reason string, field string, content string",
)

_RESPONSE_ONLY_COLUMNS = ("status", "body", "reset_seconds", "received_at", "verdict")


def decode(
    responses: DataFrame, schema: RecordSchema, keep_raw: bool = False
) -> DataFrame:
    """Explode valid responses into one row per record, including invalid records.

    Each row has the columns identifying its response, its ``pos`` in that response, a typed column per
    schema field with defaults applied, and ``fault``. ``fault`` is null for a valid record; otherwise it
    holds the ``reason`` and ``field`` of the first validation error and the record's ``content``.
    ``keep_raw`` adds ``raw``, the record as a map of strings.
    """
    lineage_cols = [
        name for name in responses.columns if name not in _RESPONSE_ONLY_COLUMNS
    ]
    records = responses.select(
        *lineage_cols,
        F.posexplode(_parse_and_validate_records(schema, keep_raw)).alias(
            "pos", "record"
        ),
    )
    return records.select(
        *lineage_cols,
        "pos",
        "record.values.*",
        "record.fault",
        *(["record.raw"] if keep_raw else []),
    )


def is_valid() -> Column:
    return F.col("fault").isNull()


def filter_valid_records(records: DataFrame) -> DataFrame:
    return records.where(is_valid()).drop("fault")


def build_quarantine_rows(records: DataFrame, schema: RecordSchema) -> DataFrame:
    """Convert invalid records to quarantine table rows."""
    return records.where(~is_valid()).select(
        F.lit(schema.feed).alias("feed"),
        *POLL_KEY,
        "response_id",
        "pos",
        F.col(schema.id_key).alias("record_key"),
        "fault.*",
    )


@cache
def _parse_and_validate_records(schema: RecordSchema, keep_raw: bool) -> Column:
    """Parse a body into an array holding each record's typed values and validation error.

    Validating inside the array, before it is exploded, is five to eight times faster than validating
    rows: a filter on validity is not rewritten into a duplicate of every check, and the checks do
    not end up in one generated method too large for the JVM to compile.
    """
    output_fields = ("values", "raw") if keep_raw else ("values",)

    def parse_record(raw: Column) -> Column:
        values = F.struct(
            *(_parse_field(raw, field).alias(field.key) for field in schema.fields)
        )
        return F.struct(raw.alias("raw"), values.alias("values"))

    def validate_record(record: Column) -> Column:
        error = _first_validation_error(record["raw"], record["values"], schema).alias(
            "fault"
        )
        return F.struct(*(record[name].alias(name) for name in output_fields), error)

    string_keys = (
        schema.keys_of("string", "timestamp_ntz")
        if keep_raw
        else schema.keys_of("string")
    )
    return F.transform(
        F.transform(parse_raw_records(string_keys), parse_record), validate_record
    )


def _parse_field(raw: Column, field: Field) -> Column:
    value = parse_value(raw[field.key], field.type, field.max_length)
    if field.default is None:
        return value
    return F.coalesce(
        value,
        F.when(
            ~F.map_contains_key(raw, field.key), F.lit(field.default).cast(field.type)
        ),
    )


def _first_validation_error(
    raw: Column, values: Column, schema: RecordSchema
) -> Column:
    """Return a record's first validation error. Unparseable timestamps are accepted and stored as null."""
    fields = schema.fields
    checks = [
        *(
            ("missing", field.key, ~F.map_contains_key(raw, field.key))
            for field in fields
            if field.required
        ),
        *(
            ("null", field.key, raw[field.key].isNull())
            for field in fields
            if not field.nullable
        ),
        *(
            ("misfit", field.key, raw[field.key].isNotNull())
            for field in fields
            if field.type != "timestamp_ntz"
        ),
    ]
    errors = (
        F.when(
            values[key].isNull() & condition,
            F.struct(F.lit(reason).alias("reason"), F.lit(key).alias("field")),
        )
        for reason, key, condition in checks
    )
    return F.coalesce(*errors).withField("content", F.to_json(raw))
