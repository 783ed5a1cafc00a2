"""Stream reader and JSON decoder for the listening events topic."""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.numeric import fill_null
from earshot.functions.text import empty_as_null
from earshot.sources.raw import Source, stream_table

BROKER_COLUMNS = (
    "message_key",
    "topic",
    "message_partition",
    "message_offset",
    "broker_timestamp",
)

# Message payload schema: field names, in order, and their types.
EVENT_FIELDS = {
    "event_id": "string",
    "user_id": "string",
    "episode_id": "string",
    "session_id": "string",
    "timestamp": "string",
    "event_type": "string",
    "position_seconds": "int",
    "completion_percentage": "double",
    "platform": "string",
    "device_type": "string",
    "app_version": "string",
    "location_country": "string",
    "skip_count": "int",
    "rewind_count": "int",
    "fast_forward_count": "int",
    "pause_count": "int",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_TIME = (
    r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def read_message_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Stream broker messages from ``kafka://host:port[,host:port]/topic`` or from stored files."""
    if not (isinstance(source, str) and source.startswith("kafka://")):
        return stream_table(spark, source, "event_messages")
    return from_kafka(
        spark.readStream.format("kafka").options(**kafka_options(source)).load()
    )


def kafka_options(url: str) -> dict[str, str]:
    """Build Kafka options that start a new job at the latest offsets and skip expired offsets.

    URL query parameters add to or override the options: ``?maxOffsetsPerTrigger=5000000``.
    """
    parts = urlsplit(url)
    return {
        "kafka.bootstrap.servers": parts.netloc,
        "subscribe": parts.path.lstrip("/"),
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        **dict(parse_qsl(parts.query)),
    }


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``event_messages`` schema."""
    return records.select(
        F.col("offset").alias("message_offset"),
        F.col("partition").alias("message_partition"),
        "topic",
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
        F.col("timestamp").alias("broker_timestamp"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message into one row with its broker columns and the sixteen event fields.

    A field that cannot be parsed as its type is null. All event fields are null unless the message
    is exactly one complete JSON object.
    """
    # Spark's parser ignores anything after the first value. To detect trailing content, wrap the
    # message in an array with a sentinel, and accept it only if the sentinel is the second element.
    sentinel = F.xxhash64("message_value")
    wrapped_json = F.concat(
        F.lit("["), "message_value", F.lit(',{"seal":'), sentinel, F.lit("}]")
    )
    # The parser also coerces any value to a string, so read strings as variants to keep the type.
    field_ddls = (
        f"{name}: {dtype.replace('string', 'variant')}"
        for name, dtype in EVENT_FIELDS.items()
    )
    objects = F.from_json(
        wrapped_json,
        f"array<struct<{', '.join(field_ddls)}, seal: long>>",
        _STRICT_JSON,
    )
    is_valid = F.get("objects", 1).seal == F.col("expected")

    def decode_field(name: str, dtype: str) -> Column:
        string_value = F.when(
            F.schema_of_variant(name) == "STRING", F.col(name).cast("string")
        )
        return (string_value if dtype == "string" else F.col(name)).alias(name)

    # Unpack with generators so that each downstream filter does not repeat the parsing.
    fields = F.struct(
        *(decode_field(name, dtype) for name, dtype in EVENT_FIELDS.items())
    )
    return (
        messages.select(
            *BROKER_COLUMNS, objects.alias("objects"), sentinel.alias("expected")
        )
        .select(
            *BROKER_COLUMNS, F.inline_outer(F.when(is_valid, F.slice("objects", 1, 1)))
        )
        .select(*BROKER_COLUMNS, F.inline(F.array(fields)))
        .withColumn("timestamp", _parse_iso_timestamp(F.col("timestamp")))
        .withColumnRenamed("timestamp", "event_timestamp")
    )


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. Seconds are optional, and the offset defaults to UTC."""
    minute, seconds, zone = (
        F.regexp_extract(text, _ISO_TIME, group) for group in (1, 2, 3)
    )
    seconds = fill_null(empty_as_null(seconds), ":00")
    zone = fill_null(empty_as_null(zone), "Z")
    return F.concat(minute, seconds, zone).try_cast("timestamp")
