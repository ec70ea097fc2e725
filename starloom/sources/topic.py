"""The sale message topic: reading it in batch or as a stream, and decoding its JSON values.

A topic is either Kafka (``format="kafka"``) or a folder of Parquet files with
the columns msg_partition, msg_offset, msg_timestamp, msg_key and msg_value,
which stands for one in tests and archives. Records are identified by
(msg_partition, msg_offset); copies of a record are identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.fields import MESSAGE_FIELDS, SALE_FIELDS

TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_timestamp", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
])

_CORRUPT = "_corrupt_record"

# Every message field is read as text: strings as themselves, numbers as their JSON text.
MESSAGE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in MESSAGE_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())]
)

# Strict JSON, as a standard JSON reader accepts it: no single quotes, NaN tokens,
# comments or unquoted names. Trailing text after the first value is ignored.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

ARRIVAL_ORDER = ("msg_timestamp", "msg_partition", "msg_offset")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder-backed topic in batch, all records from the earliest."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_stream(
    spark: SparkSession,
    folder: str | None = None,
    *,
    file_glob: str | None = None,
    kafka_bootstrap_servers: str | None = None,
    topic: str | None = None,
    max_records_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the topic as a stream from its earliest record.

    With ``kafka_bootstrap_servers`` the Kafka source is used (it needs the
    Kafka connector on the classpath); otherwise ``folder`` is a folder-backed
    topic read by the file stream source, optionally only files matching
    ``file_glob``. Either way the stream has the columns msg_partition,
    msg_offset, msg_timestamp and msg_value; the key is dropped because the
    producer sends none.
    """
    if kafka_bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_bootstrap_servers)
            .option("subscribe", topic or "sales-raw")
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "true")
        )
        if max_records_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_records_per_trigger))
        return reader.load().select(
            F.col("partition").cast("int").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("msg_timestamp"),
            F.col("value").cast("string").alias("msg_value"),
        )
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select("msg_partition", "msg_offset", "msg_timestamp", "msg_value")


def _parsed(value: Column) -> Column:
    return F.from_json(value, MESSAGE_SCHEMA, _JSON_OPTIONS)


def _is_array_sql(value: str) -> str:
    """Whether text that is no object is one whole JSON array, repeated names inside it allowed.

    The text is read as the value of a field and as the only item of an array: nothing but a single value fits both.
    """
    options = "map('mode', 'PERMISSIVE', 'columnNameOfCorruptRecord', '_bad')"
    field = f"from_json(concat('{{\"v\":', {value}, '}}'), 'v STRING, _bad STRING', {options})"
    item = f"from_json(concat('[', {value}, ']'), 'ARRAY<STRING>')"
    return f"(ltrim({value}) LIKE '[%' AND {field}._bad IS NULL AND coalesce(size({item}) = 1, false))"


def with_parsed(topic: DataFrame) -> DataFrame:
    """Add the decoded message struct ``_msg`` and the reject-relevant flags.

    ``_null_value``: the record has no value. ``_malformed``: the value is not
    JSON text. Blank text and valid non-objects (null, 42, [1]) are not
    malformed; they decode as an object with no fields. A value is malformed
    when the strict JSON reader flags it and it is not a valid JSON value at
    all (``try_parse_json``, which on its own would reject repeated names, or an array that holds some).
    """
    parsed = topic.withColumn("_msg", _parsed(F.col("msg_value")))
    return parsed.selectExpr(
        "*",
        "msg_value IS NULL AS _null_value",
        f"msg_value IS NOT NULL AND _msg.{_CORRUPT} IS NOT NULL AND try_parse_json(msg_value) IS NULL "
        f"AND NOT {_is_array_sql('msg_value')} AS _malformed",
    )


def decoded_field_sqls() -> list[str]:
    """The 52 message fields as text expressions; a non-object value gives all nulls."""
    return [f"CASE WHEN _msg.{_CORRUPT} IS NULL THEN _msg.`{f}` END AS `{f}`" for f in MESSAGE_FIELDS]


def decoded_fields(parsed: DataFrame) -> list[Column]:
    return [F.expr(e) for e in decoded_field_sqls()]


def json_decode(topic: DataFrame) -> DataFrame:
    """Parse every loadable message into its 50 sale fields and 2 stream fields as text.

    One row per topic row, copies included; records with a null value or
    malformed JSON are left out (they are rejects). A repeated field name takes
    the last value; other fields are ignored; text is kept exactly.
    """
    cols = ["msg_partition", "msg_offset", "msg_timestamp", "_null_value", "_malformed", *MESSAGE_FIELDS]
    decoded = with_parsed(topic).selectExpr(
        "msg_partition", "msg_offset", "msg_timestamp", "_null_value", "_malformed", *decoded_field_sqls()
    )
    # A filter on decoded columns would be pushed under the decoding and decode again for
    # every column it reads. Passing the row through a one-row generator keeps the filter
    # above it, so each message is decoded once.
    fenced = decoded.select(F.inline(F.array(F.struct(*cols))))
    return fenced.where(~F.col("_null_value") & ~F.col("_malformed")).drop("_null_value", "_malformed")


def nul_in_fields_sql(fields: tuple[str, ...] = SALE_FIELDS) -> str:
    """True when any of the given text columns contains the character U+0000."""
    return "(" + " OR ".join(f"coalesce(instr(`{f}`, char(0)) > 0, false)" for f in fields) + ")"


def decoded_positions(topic: DataFrame) -> DataFrame:
    """json_decode rows with each (msg_partition, msg_offset) once.

    Copies are dropped before the decodable filter, so the filter sits above
    the shuffle and the JSON is decoded once per row.
    """
    parsed = with_parsed(topic)
    rows = parsed.selectExpr(
        "msg_partition", "msg_offset", "msg_timestamp", "_null_value", "_malformed", *decoded_field_sqls()
    ).dropDuplicates(["msg_partition", "msg_offset"])
    return rows.where(~F.col("_null_value") & ~F.col("_malformed")).drop("_null_value", "_malformed")
