"""The raw message topic: strict JSON validation, typed parsing and the admission rule.

A message value is accepted only when it is exactly one JSON object.  Spark's JSON readers stop
after the first complete value, so the value is parsed inside a two-element array
``[value, 0]``: trailing text, a second value or a byte-order mark then make the whole parse fail.
Fields are read from the parsed variant by name and type-checked, so a field of the wrong JSON
type becomes null instead of being coerced.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.text import mentions_keyword
from jobpulse.functions.timefmt import bucket_index, bucket_time, epoch_millis_or

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_ARRAY = "^ARRAY<(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\\([0-9]+,[0-9]+\\)|VOID)>$"

# What is read from a message, in one pass over it.  Variants keep each value's own JSON type.
_FIELDS = ("struct<id: variant, id_str: variant, timestamp_ms: variant, text: variant, lang: variant, "
           "user: struct<screen_name: variant>, place: struct<country_code: variant>, "
           "geo: struct<coordinates: variant>, delete: variant, limit: variant>")

# Raw topic layout, declared so that streams never infer it.
MESSAGE_SCHEMA = "msg_offset bigint, arrival_time timestamp, msg_key string, value string"

PARSED_COLUMNS = ("msg_offset", "is_corrupt", "id", "post_id", "event_time", "author", "text",
                  "lang", "country_code", "coordinates")


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _string(value: Column) -> Column:
    return F.when(_kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _post_id_number(value: Column) -> Column:
    kind = _kind(value)
    as_text = F.try_variant_get(value, "$", "string")
    number = F.try_variant_get(value, "$", "decimal(38,10)")  # 1.0 and 1e3 are whole numbers too
    return (F.when(kind.isin(*_INTEGRAL), F.try_variant_get(value, "$", "bigint"))
            .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)") & (number == F.floor(number)),
                  number.try_cast("bigint"))
            .when((kind == "STRING") & as_text.rlike("^[0-9]+\\z"), as_text.try_cast("bigint")))


def _coordinates(value: Column) -> Column:
    return F.when(_kind(value).rlike(_NUMBER_ARRAY),
                  F.try_variant_get(value, "$", "array<double>"))


def _accept_repeated_keys(messages: DataFrame) -> None:
    """An object that repeats a key is valid JSON; Spark's parser accepts it by this setting."""
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _one_row(**columns: Column) -> Column:
    """Generator of one row with ``columns``.  Expressions above a generator refer to its columns and never
    take in what computes them, so each is computed once per row, however often it is used."""
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


def _with_json(messages: DataFrame) -> DataFrame:
    """Adds ``_digest`` and ``_wrapped``, from which :func:`message_is_object` reads the value."""
    # The parser stops after the first value.  In an array with the value's own digest, anything
    # after the object, even text that closes the array itself, breaks the array or the digest.
    wrapped = F.try_parse_json(F.concat(F.lit("["), "value", F.lit(',"'), "_digest", F.lit('"]')))
    return (messages.withColumn("_digest", F.sha2(F.col("value").cast("binary"), 256))
            .select("*", _one_row(_wrapped=wrapped)))


def message_is_object(value: Column, digest: Column, wrapped: Column) -> tuple[Column, Column]:
    """(is_object, the object's ``_FIELDS``) for a raw message value parsed by :func:`_with_json`."""
    ok = (value.isNotNull()
          & F.coalesce(value.rlike("^[ \\t\\r\\n]*\\{"), F.lit(False))
          & wrapped.isNotNull()
          & F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == digest, F.lit(False))
          & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return ok, F.try_variant_get(wrapped, "$[0]", _FIELDS)


def parse_messages(messages: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """One typed post row per message; ``is_corrupt`` flags values that are not one JSON object.

    Columns are those of ``PARSED_COLUMNS`` plus ``extra`` message columns (e.g. ``value``,
    ``arrival_time``) carried unchanged.  Notices parse as objects with null post fields.
    ``event_time`` is ``timestamp_ms`` as epoch milliseconds when usable, else the arrival time.
    """
    _accept_repeated_keys(messages)
    ok, fields = message_is_object(F.col("value"), F.col("_digest"), F.col("_wrapped"))
    staged = _with_json(messages).select("msg_offset", "arrival_time",
                                         *[c for c in extra if c not in ("msg_offset", "arrival_time")],
                                         _one_row(_fields=F.when(ok, fields)))
    o = F.col("_fields")  # null for a corrupt message, and so is each of its fields

    def keep(c: Column) -> Column:
        return F.when(o.isNotNull(), c)

    return staged.select(
        "msg_offset",
        o.isNull().alias("is_corrupt"),
        _post_id_number(o.id).alias("id"),
        _string(o.id_str).alias("post_id"),
        keep(epoch_millis_or(_string(o.timestamp_ms), F.col("arrival_time"))).alias("event_time"),
        _string(o.user.screen_name).alias("author"),
        _string(o.text).alias("text"),
        _string(o.lang).alias("lang"),
        _string(o.place.country_code).alias("country_code"),
        _coordinates(o.geo.coordinates).alias("coordinates"),
        keep(o.id.isNotNull() & ~F.coalesce(_kind(o.id) == "VOID", F.lit(False))).alias("has_id"),
        keep(o.delete.isNotNull()).alias("is_delete"),
        _post_id_number(F.try_variant_get(o.delete, "$.status.id", "variant")).alias("withdrawn_id"),
        keep(o.limit.isNotNull()).alias("is_limit"),
        *[F.col(c) for c in extra],
    )


def corrupt_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is null or not exactly one JSON object, unchanged."""
    _accept_repeated_keys(messages)
    ok, _ = message_is_object(F.col("value"), F.col("_digest"), F.col("_wrapped"))
    return _with_json(messages).where(~ok).select("msg_offset", "arrival_time", "value")


def admissible(parsed: DataFrame, keywords: Iterable[str] = ("job",), country: str = "US",
               language: str = "en") -> DataFrame:
    """Parsed messages that the fetcher forwards: a job post placed in the country and written
    in the language (all comparisons exact; missing fields fail)."""
    return parsed.where(is_admissible(keywords, country, language))


def is_admissible(keywords: Iterable[str] = ("job",), country: str = "US",
                  language: str = "en") -> Column:
    """The test of :func:`admissible` as a column over parsed messages."""
    return (~F.col("is_corrupt") & (F.col("country_code") == country) & (F.col("lang") == language)
            & mentions_keyword(F.col("text"), keywords))


def topic_health(messages: DataFrame, lateness_seconds: int = 10) -> DataFrame:
    """Counts per hour of arrival: messages, and those that are corrupt, notices, posts, admitted,
    redelivered (the post's id came before) or late (their post was written more than
    ``lateness_seconds`` before they arrived)."""
    # Messages without an id are no repeats of each other: each is a partition of its own.
    same_post = Window.partitionBy("id", F.when(F.col("id").isNull(), F.col("msg_offset")))
    delay = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    is_post = F.col("id").isNotNull()
    parsed = parse_messages(messages, extra=("arrival_time",)).select(
        bucket_index(F.col("arrival_time"), 3600).alias("hour"), "id", "msg_offset", "is_corrupt",
        "is_delete", "is_limit", is_post.alias("is_post"), is_admissible().alias("admitted"),
        (is_post & (delay > lateness_seconds * 1_000_000)).alias("late"))
    marked = parsed.withColumn("again", F.col("is_post")
                               & (F.col("msg_offset") > F.min("msg_offset").over(same_post)))
    return (marked.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if("is_corrupt").alias("corrupt"),
                 F.count_if("is_delete").alias("deletes"), F.count_if("is_limit").alias("limits"),
                 F.count_if("is_post").alias("posts"), F.count_if("admitted").alias("admitted"),
                 F.count_if("again").alias("redelivered"), F.count_if("late").alias("late"))
            .withColumn("hour_start", bucket_time(F.col("hour"), 3600))
            .select("hour_start", "messages", "corrupt", "deletes", "limits", "posts", "admitted",
                    "redelivered", "late"))
