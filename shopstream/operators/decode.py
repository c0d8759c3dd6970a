"""Decoding and encoding of topic records.

``decode_records`` turns raw stream records (key, value, topic, partition,
offset, timestamp) into typed rows: the value is parsed once with the fixed
envelope schema of its payload kind, the fields are lifted out of ``data``, and
the temporal text fields are parsed. Parsing is permissive: a field of the wrong
JSON type becomes null while its siblings survive, and a value that is not a
JSON object with an object ``data`` gives ``payload_ok = false`` and nulls. Text
fields also take numbers, just as they are written.

``encode_records`` is the inverse: typed rows back into keyed, enveloped JSON
records, written so that decoding returns the row exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.columns import parse_iso_date, parse_iso_timestamp, utf8_text
from shopstream.schemas import Payload

# Options for JSON written by the encoder: keep nulls, and write zone-less ISO
# timestamps with microseconds, so that decoding returns the value exactly.
ENCODE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


# JSON as its standard has it, without Spark's extras.
DECODE_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Follows each value as a second list element; if it isn't read back, the value was more than one JSON text.
END_MARK = "end of value"


def _with_plain_texts(payload: Payload, value: Column) -> Column:
    """The JSON with each text field holding text or null only.

    The parser makes text of anything it finds in a text field. So numbers are put
    in quotes, to be read as they are written, and a field that holds true, false, a
    list or an object loses its name. The few values that have any are rewritten,
    still as text; all are parsed once.
    """
    names = "|".join([n for n, kind in payload.wire if isinstance(kind, T.StringType)] + ["event_type", "timestamp"])
    field = rf'"({names})"\s*:\s*'
    number = r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])"
    quoted = F.regexp_replace(value, field + number, '"$1":"$2"')
    return F.when(value.rlike(field + r'[^"\sn]'), F.regexp_replace(quoted, field + r"(?=[tf{\[])", '"":')).otherwise(value)


def _typed_field(payload: Payload, name: str, raw: Column) -> Column:
    if name in payload.timestamps:
        return parse_iso_timestamp(raw)
    if name in payload.dates:
        return parse_iso_date(raw)
    return raw


def decode_records(records: DataFrame, payload: Payload, keep_value: bool = False) -> DataFrame:
    """One typed row per input record, repeats kept.

    Output: topic, partition, offset, record_key, broker_time, payload_ok,
    event_type, sent_at and the payload's typed fields; with ``keep_value`` the
    raw ``value`` bytes follow, with the envelope's own event type and send
    time (``envelope_event_type``, ``envelope_sent_at``, set even when ``data``
    is not an object), for the reject table and the event log. It is a pure
    projection (no shuffle), usable on batch and streaming DataFrames alike.
    """
    extra = ["value"] if keep_value else []
    # The parser keeps fields read before a syntax error, so a record whose
    # payload failed is re-checked as a whole; only those few records pay for
    # the second parse, since CASE evaluates its branches lazily.
    ok_or_valid = F.col("_envelope.data").isNotNull() | F.try_parse_json(utf8_text("value")).isNotNull()
    event_type, sent_at = F.col("_envelope.event_type"), parse_iso_timestamp(F.col("_envelope.timestamp"))
    envelope_cols = (
        [
            F.when(ok_or_valid, event_type).alias("envelope_event_type"),
            F.when(ok_or_valid, sent_at).alias("envelope_sent_at"),
        ]
        if keep_value
        else []
    )
    listed = F.concat(F.lit("["), _with_plain_texts(payload, utf8_text("value")), F.lit(f',{{"event_type":"{END_MARK}"}}]'))
    envelopes = F.from_json(listed, T.ArrayType(payload.envelope_schema()), DECODE_JSON_OPTIONS)
    whole = (F.size("_envelopes") == 2) & (F.get("_envelopes", F.lit(1))["event_type"] == END_MARK)
    # The parse sits inside a one-element generator, so that filters on decoded
    # fields cannot be pushed below it and re-parse the JSON: each value is
    # parsed exactly once.
    parsed = records.select(
        "topic",
        "partition",
        "offset",
        utf8_text("key").alias("record_key"),
        F.col("timestamp").alias("broker_time"),
        F.inline(F.array(F.struct(envelopes.alias("_envelopes")))),
        *extra,
    ).withColumn("_envelope", F.when(whole, F.get("_envelopes", F.lit(0))))
    ok = F.col("_envelope.data").isNotNull()
    payload_cols = [F.when(ok, event_type).alias("event_type"), F.when(ok, sent_at).alias("sent_at")]
    # A field of a missing or non-object ``data`` is already null.
    for name in payload.field_names:
        payload_cols.append(_typed_field(payload, name, F.col(f"_envelope.data.{name}")).alias(name))
    return parsed.select(
        "topic",
        "partition",
        "offset",
        "record_key",
        "broker_time",
        ok.alias("payload_ok"),
        *payload_cols,
        *extra,
        *envelope_cols,
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); replays are exact copies.

    A hash aggregate on the record coordinates with map-side combine, so a
    replayed record is collapsed before it is shuffled.
    """
    return records.dropDuplicates(["topic", "partition", "offset"])


def encode_records(
    rows: DataFrame,
    payload: Payload,
    columns: list[str] | tuple[str, ...],
    sent_at: Column | None = None,
    event_type: str | None = None,
) -> DataFrame:
    """Typed rows to enveloped JSON records keyed by customer id.

    Output: key (customer_id as text; an empty id becomes null), value (the JSON
    text ``{event_type, timestamp, data}``), event_type and the send time.
    """
    sent_at = sent_at if sent_at is not None else F.current_timestamp()
    event_type = event_type or payload.event_type
    data = F.struct(*[F.col(c) for c in columns])
    envelope = F.struct(
        F.lit(event_type).alias("event_type"),
        F.date_format(sent_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        data.alias("data"),
    )
    return rows.select(
        F.nullif(F.col("customer_id"), F.lit("")).alias("key"),
        F.to_json(envelope, ENCODE_JSON_OPTIONS).alias("value"),
        F.lit(event_type).alias("event_type"),
        sent_at.alias("sent_at"),
    )
