"""Chat topic records to messages and customer tokens.

Records carry ``kafka_partition, kafka_offset, msg_key, value, produced_at``.
A record is identified by its partition and offset; redelivered copies are
identical and count once. The value should be one JSON object, or an array
of objects, describing ``{"id", "chattext", "agentcustind"}``.

The message schema is declared here, never inferred: values are parsed into
Spark's semi-structured VARIANT type, which keeps strict JSON validity, the
position of each element in an array, and the JSON type of ``id`` (a number
or a string of digits both give the integer id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.text import is_blank, tokenize
from skein.operators.joins import anti_join_values

RECORD_KEY = ["kafka_partition", "kafka_offset"]

MESSAGE_COLUMNS = ["kafka_partition", "kafka_offset", "pos", "id", "chattext", "agentcustind", "produced_at"]

TOKEN_COLUMNS = ["kafka_partition", "kafka_offset", "pos", "token_no", "id", "chat_splits", "produced_at"]

MESSAGE = "struct<id: variant, chattext: string, agentcustind: string>"

CUSTOMER = "c"
AGENT = "a"


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (partition, offset).

    Redelivered copies are identical in every column, so a distinct over all
    columns drops exactly them, as a hash aggregate partially applied
    map-side (no sort), with the rows spread by their key.
    """
    return records.distinct()


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def parsed_values(records: DataFrame) -> DataFrame:
    """Records with ``doc`` (the parsed value, NULL when not valid JSON) and ``elements``.

    ``elements`` is the lone object as a one-element array, the array itself,
    or NULL for valid JSON that is neither an object nor an array.
    """
    # The parser stops after the first value, so what follows it shows only inside another object.
    wrapped = F.concat(F.lit('{"v":'), "value", F.lit(',"end_of_value":0}'))
    members = F.try_variant_get(F.try_parse_json(wrapped), "$", "map<string,variant>")
    # It also refuses objects that repeat a name; of those the declared members are read, the last one of each.
    valid = F.json_object_keys(wrapped) == F.array(F.lit("v"), F.lit("end_of_value"))
    repeated = F.when(
        F.col("value").rlike(r"\A[ \t\r\n]*\["), F.to_variant_object(F.from_json("value", f"array<{MESSAGE}>"))
    ).otherwise(F.to_variant_object(F.from_json("value", MESSAGE)))
    found = F.when(F.array_sort(F.map_keys("members")) == F.array(F.lit("end_of_value"), F.lit("v")), F.col("members")["v"])
    doc = F.when(F.col("members").isNotNull(), found).when(valid, repeated)
    # A valid JSON document is an object or an array exactly when its first
    # non-whitespace character is '{' or '['.
    first = F.regexp_extract("value", r"\A[ \t\r\n]*([\[{])", 1)
    once = records.select("*", F.explode(F.array(members)).alias("members"))  # filters aren't pushed below it
    with_doc = once.withColumn("doc", doc).withColumn("__first", first).drop("members")
    elements = (
        F.when(F.col("doc").isNull(), F.lit(None))
        .when(F.col("__first") == "{", F.array(F.col("doc")))
        .when(F.col("__first") == "[", F.try_variant_get(F.col("doc"), "$", "array<variant>"))
    )
    return with_doc.withColumn("elements", elements).withColumn("lone_object", F.col("__first") == "{").drop("__first")


def _int_id(e: Column) -> Column:
    """The ``id`` member as a 32-bit integer: a JSON integer, or a string of digits."""
    kind = F.schema_of_variant(F.try_variant_get(e, "$.id", "variant"))
    text = F.try_variant_get(e, "$.id", "string")
    return (
        F.when(kind == "BIGINT", text.try_cast("int"))
        .when((kind == "STRING") & text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))
    )


def messages_of_parsed(parsed: DataFrame, *extra: str) -> DataFrame:
    """One row per object element of each parsed record (plus the ``extra`` record columns)."""
    exploded = parsed.select(
        *RECORD_KEY, "produced_at", "lone_object", *extra, F.posexplode_outer("elements").alias("pos", "e")
    ).where(F.col("e").isNotNull() & (F.col("lone_object") | _is_object(F.col("e"))))
    return exploded.select(
        *extra,
        "kafka_partition",
        "kafka_offset",
        F.col("pos").cast("int").alias("pos"),
        _int_id(F.col("e")).alias("id"),
        F.try_variant_get("e", "$.chattext", "string").alias("chattext"),
        F.try_variant_get("e", "$.agentcustind", "string").alias("agentcustind"),
        "produced_at",
    )


def parse_messages(records: DataFrame, columns: list[str] = MESSAGE_COLUMNS) -> DataFrame:
    """Messages of chat records, each delivered record counted once.

    Copies of a record give equal messages, so they are dropped after parsing,
    when only the wanted ``columns`` and the message's place in the topic are
    left to shuffle.
    """
    place = [*RECORD_KEY, "pos"]
    rows = messages_of_parsed(parsed_values(records)).select(*place, *[c for c in columns if c not in place])
    return rows.distinct().select(*columns)


def stop_list(stop_words: DataFrame, column: str = "stopword") -> DataFrame:
    """Distinct stop words holding some character above U+0020, taken exactly as written."""
    return stop_words.select(F.col(column).alias("stopword")).where(~is_blank("stopword")).distinct()


def all_customer_tokens(messages: DataFrame, speaker: str = CUSTOMER) -> DataFrame:
    """Tokens of messages whose speaker indicator is exactly ``speaker``, before stop-word removal.

    Text is split at every single space; NULL text gives no tokens and empty
    text one empty token.
    """
    cust = messages.where(F.col("agentcustind") == speaker)
    return cust.select(
        "kafka_partition",
        "kafka_offset",
        "pos",
        F.posexplode(tokenize("chattext")).alias("token_no", "chat_splits"),
        "id",
        "produced_at",
    ).select(
        "kafka_partition",
        "kafka_offset",
        "pos",
        F.col("token_no").cast("int").alias("token_no"),
        "id",
        "chat_splits",
        "produced_at",
    )


def remove_stop_words(tokens: DataFrame, stops: DataFrame) -> DataFrame:
    """Tokens not exactly equal to any stop word (a size-checked broadcast anti join)."""
    return anti_join_values(tokens, "chat_splits", stops, "stopword")


def customer_tokens(records: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Kept customer tokens of chat records, one row per token with its origin."""
    return remove_stop_words(all_customer_tokens(parse_messages(records)), stop_list(stop_words))


def word_counts(tokens: DataFrame) -> DataFrame:
    """All-time count of each word per chat id; partial aggregation collapses hot keys map-side."""
    return tokens.groupBy("id", "chat_splits").agg(F.count(F.lit(1)).alias("cnt"))
