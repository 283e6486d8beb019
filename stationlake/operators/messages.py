"""Filter and parse requests from the server's message log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.domain import MESSAGE_SORT_COLUMNS
from stationlake.functions.columns import with_columns_evaluated_once
from stationlake.functions.json_values import Json, parse_object

# The parsed payload added by :func:`with_body`. A malformed payload has no fields.
BODY = Json("body")

# Idempotency key shared by a request and its retries.
REQUEST_KEY = ("user_id", "request_id")


def filter_by_type(messages: DataFrame, *message_types: str) -> DataFrame:
    """Return the messages of the given types."""
    return messages.where(F.col("message_type").isin(*message_types))


def with_body(messages: DataFrame) -> DataFrame:
    """Add ``body``: the parsed payload, or null if it is not a JSON object."""
    return with_columns_evaluated_once(messages, body=parse_object("payload"))


def with_fields(messages: DataFrame, **fields: Column) -> DataFrame:
    """Replace the payload with columns extracted from ``BODY``."""
    return with_columns_evaluated_once(with_body(messages), **fields).drop(
        "body", "payload"
    )


def arrival_order() -> Column:
    """Return a struct sort key that orders messages by their position in the log."""
    return F.struct(*MESSAGE_SORT_COLUMNS)


def get_first_per_key(
    messages: DataFrame, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    """Return the earliest message per key with its ``value_cols``, using partial aggregation before the shuffle."""
    earliest = F.min(F.struct(*MESSAGE_SORT_COLUMNS, *value_cols))
    return (
        messages.groupBy(*keys).agg(earliest.alias("_first")).select(*keys, "_first.*")
    )


def serial_number(prefix: str) -> Column:
    """Return a unique, deterministic serial number for the record created from a message."""
    return F.concat_ws("-", F.lit(prefix), F.unix_millis("received_at"), "message_id")
