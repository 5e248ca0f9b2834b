"""Message formats of the motion and weather feeds: schema-based decoding and quarantining of invalid messages."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, format_string, lit, raise_error, when

from stridewind.functions import payloads
from stridewind.operators.projection import with_columns_no_pushdown
from stridewind.schemas import MESSAGES, MOTION_FIELDS, WEATHER_FIELDS

QUARANTINE = f"topic string, {MESSAGES}, reason string"


@dataclass(frozen=True)
class Feed:
    """The message schema and decoder for one feed.

    A message is decodable if it is a single strictly valid JSON object whose numeric fields fit their types.
    Fields are matched by exact name; unknown fields are ignored and missing ones are null. With
    ``truncates``, an integer field accepts any finite number and is null on overflow.
    The methods support batch and streaming DataFrames, parse each payload at most once and do not shuffle.
    """

    name: str
    fields: Mapping[str, str]
    truncates: bool = False

    @property
    def table(self) -> str:
        """The name of the table in which this feed's messages are recorded."""
        return f"{self.name}_messages"

    @property
    def sent_fields(self) -> dict[str, str]:
        """The data type accepted for each field in a message payload."""
        return {
            name: "double" if self.truncates and dtype == "int" else dtype
            for name, dtype in self.fields.items()
        }

    def judge(self, messages: DataFrame) -> DataFrame:
        """Parse and validate each payload, adding the ``record`` column and a ``decodable`` flag."""
        parsed_df = with_columns_no_pushdown(
            messages, record=payloads.parse("payload", self.sent_fields)
        )
        return parsed_df.withColumn(
            "decodable", payloads.matches_schema("record", self.sent_fields)
        )

    def decode(self, messages: DataFrame, strict: bool = False) -> DataFrame:
        """Return the decodable messages with their fields added. If ``strict``, an invalid message fails the job."""
        fields = (self._field(name).alias(name) for name in self.fields)
        return (
            self.judge(messages)
            .filter(self._accepted(strict))
            .select(*messages.columns, *fields)
        )

    def decode_or_reject(self, messages: DataFrame, strict: bool = False) -> DataFrame:
        """Combine :meth:`decode` and :meth:`rejects` in one pass. Each row is either decoded or ``quarantined``."""
        fields = (
            when(col("decodable"), self._field(name)).alias(name)
            for name in self.fields
        )
        reject_exprs = {
            "topic": lit(self.name),
            "payload": col("payload"),
            "reason": payloads.rejection_reason(col("payload")),
        }
        reject_cols = (
            when(~col("decodable"), value).alias(name)
            for name, value in reject_exprs.items()
        )
        quarantined = (~self._accepted(strict)).alias("quarantined")
        return self.judge(messages).select(
            "msg_id", "arrival_ts", *fields, *reject_cols, quarantined
        )

    def rejects(self, messages: DataFrame) -> DataFrame:
        """Return the undecodable messages unchanged, with their topic and rejection ``reason``."""
        reason = payloads.rejection_reason(col("payload")).alias("reason")
        slow_path_df = messages.filter(
            ~payloads.matches_schema_fast(col("payload"), self.sent_fields)
        )
        rejected_df = self.judge(slow_path_df).filter(~col("decodable"))
        return rejected_df.select(
            lit(self.name).alias("topic"), "msg_id", "arrival_ts", "payload", reason
        )

    def _field(self, name: str) -> Column:
        return expr(f"try_cast(record.{name} AS {self.fields[name]})")

    def _accepted(self, strict: bool) -> Column:
        if not strict:
            return col("decodable")
        error_message = format_string(f"undecodable {self.name} message %d", "msg_id")
        return when(col("decodable"), True).otherwise(raise_error(error_message))


MOTION_FEED = Feed("motion", MOTION_FIELDS)
WEATHER_FEED = Feed("weather", WEATHER_FIELDS, truncates=True)
FEEDS = (MOTION_FEED, WEATHER_FEED)
