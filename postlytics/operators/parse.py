"""Decode raw messages into typed posts, keeping bad input apart.

Decoding is a narrow, shuffle-free projection, so it runs the same way on a
batch table and inside a streaming query.  Deduplication by post id is the
single shuffle of the ingest path and is done last, after every per-message
column has been computed, so that the exchange carries only the columns a
report needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions.numbers import lenient_bigint
from postlytics.schemas import CREATED_AT_FORMAT, paths_for, payload_schema

MESSAGE_KEY = ["topic", "part_no", "msg_offset"]
# Arrival order of messages; every "first" of the stream is by this order.
SEQ_COLUMNS = ["msg_ts", "part_no", "msg_offset"]


def decode(messages: DataFrame, payload_col: str = "payload", paths=None) -> DataFrame:
    """Add ``p``, the payload parsed with the declared post schema.

    ``paths`` limits the schema to the fields a job reads (plus the fields
    that decide acceptance); None parses every declared field.
    """
    return messages.withColumn("p", F.from_json(F.col(payload_col), payload_schema(paths)))


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (F.length(c) > 0)


def accepted(p: Column | None = None) -> Column:
    """A payload is a post when it has id_str, a text and the author's id_str."""
    p = F.col("p") if p is None else p
    return _non_empty(p["id_str"]) & p["text"].isNotNull() & _non_empty(p["user"]["id_str"])


def _strictly(payload: Column, test: Callable[[Column], Column]) -> Column:
    """Whether ``payload`` is one JSON document that passes ``test``; parsed once.

    Spark's JSON readers also take single quotes and ignore what follows the document.  Inside
    brackets both are errors, or make a second element.
    """
    document = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    alone = lambda v: F.try_variant_get(v, "$[1]", "variant").isNull()
    return F.coalesce(F.exists(F.array(document), lambda v: v.isNotNull() & alone(v) & test(v)), F.lit(False))


def is_object(payload: Column) -> Column:
    return F.json_object_keys(payload).isNotNull() & _strictly(payload, lambda v: F.lit(True))


def has_text(payload: Column) -> Column:
    """Whether ``payload`` is a JSON object whose ``text`` is a string."""
    return _strictly(payload, lambda v: F.schema_of_variant(F.try_variant_get(v, "$[0].text", "variant")) == "STRING")


def reject_reason(payload: Column | None = None, p: Column | None = None) -> Column:
    """The first reason a message cannot become a post; null for a post."""
    p = F.col("p") if p is None else p
    payload = F.col("payload") if payload is None else payload
    notice = F.arrays_overlap(F.json_object_keys(payload), F.array(F.lit("limit"), F.lit("delete")))
    return (
        F.when(payload.isNull() | payload.rlike(r"^\s*$"), F.lit("empty"))
        .when(~is_object(payload), F.lit("bad_json"))
        .when(~_non_empty(p["id_str"]) & notice, F.lit("notice"))
        .when(~_non_empty(p["id_str"]), F.lit("missing_id"))
        .when(~has_text(payload), F.lit("missing_text"))
        .when(~_non_empty(p["user"]["id_str"]), F.lit("missing_user"))
    )


def parse_created_at(value: Column) -> Column:
    """Timestamp of a feed time string, which is always in UTC; null when it does not parse."""
    without_day = F.regexp_extract(value, r"^[A-Za-z]{3} (.+ \+0000 \d+)$", 1)
    return F.try_to_timestamp(without_day, F.lit(CREATED_AT_FORMAT))


def decode_posts(messages: DataFrame, paths=None) -> DataFrame:
    """The messages that are posts, with ``p`` as in ``decode``.

    A filter on ``p`` would be pushed below the parse, which Spark then repeats for
    each condition; filtering a one-element array parses every payload once.  A strict look at the
    document comes first, as in ``reject_reason``.
    """
    parsed = F.from_json(F.col("payload"), payload_schema(paths))
    whole = messages.where(has_text(F.col("payload")))
    return whole.select("*", F.explode(F.filter(F.array(parsed), accepted)).alias("p"))


def post_columns(p: Column | None = None, payload: Column | None = None) -> dict[str, Column]:
    """Flattened post fields of a decoded payload, by output name."""
    p = F.col("p") if p is None else p
    payload = F.col("payload") if payload is None else payload
    user = p["user"]
    rs = p["retweeted_status"]
    return {
        "id": p["id_str"],
        "created_at": parse_created_at(p["created_at"]),
        "reply_to_id": p["in_reply_to_status_id_str"],
        "text": p["text"],
        "lang": p["lang"],
        "source": p["source"],
        "user_id": user["id_str"],
        "screen_name": user["screen_name"],
        "user_location": user["location"],
        "followers_count": lenient_bigint(user["followers_count"]),
        "friends_count": lenient_bigint(user["friends_count"]),
        "is_retweet": rs.isNotNull(),
        "own_retweet_count": lenient_bigint(p["retweet_count"]),
        "own_favorite_count": lenient_bigint(p["favorite_count"]),
        "raw": payload,
    }


PARSED_COLUMNS = [
    "id", "msg_ts", "part_no", "msg_offset", "created_at", "reply_to_id", "text", "lang",
    "source", "user_id", "screen_name", "user_location", "followers_count", "friends_count",
    "is_retweet", "own_retweet_count", "own_favorite_count", "raw",
]


def accepted_messages(messages: DataFrame, extra: dict[str, Column] | None = None,
                      columns: Sequence[str] | None = None, extra_paths: Sequence[str] = ()) -> DataFrame:
    """One row per accepted message (copies and resends included).

    Carries the message coordinates, the flattened post fields and any extra
    per-message columns (for example scores), all computed without a shuffle.
    With ``columns``, only those are built and only their JSON fields are
    decoded (``extra_paths`` names fields read by extra columns).
    """
    cols = {**post_columns(), **(extra or {})}
    paths = None
    if columns is not None:
        cols = {k: v for k, v in cols.items() if k in columns}
        known = paths_for([c for c in columns if c not in SEQ_COLUMNS and c != "topic"])
        paths = None if known is None else known | set(extra_paths)
    decoded = decode_posts(messages, paths)
    return decoded.select(*[F.col(c) for c in ("topic", *SEQ_COLUMNS)],
                          *[expr.alias(name) for name, expr in cols.items()])


def first_arrival(rows: DataFrame, key: str | Sequence[str], columns: Sequence[str],
                  order: Sequence[str] = SEQ_COLUMNS) -> DataFrame:
    """Keep, for each key, the listed columns of its first row by ``order``.

    A grouped ``min_by`` is an ordinary aggregate: it is combined on the map
    side before the exchange (so a key repeated a million times ships one row
    per partition), and only the requested columns cross the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    carried = [c for c in columns if c not in keys]
    pick = F.min_by(F.struct(*[F.col(c) for c in carried]), F.struct(*[F.col(c) for c in order]))
    out = rows.groupBy(*keys).agg(pick.alias("_first"))
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in carried]).select(*columns)


def parse_posts(messages: DataFrame, columns: Sequence[str] = PARSED_COLUMNS,
                extra: dict[str, Column] | None = None) -> DataFrame:
    """One typed row per distinct post id, from its first accepted message."""
    rows = accepted_messages(messages, extra, columns if not extra else None)
    return first_arrival(rows, "id", columns)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot become a post, with the reason; copies of a message are all listed.

    A message whose post id is accepted is never a reject, so a resent copy of
    a good post is not listed.
    """
    flagged = decode(messages, paths=[]).withColumn("reason", reject_reason())
    return flagged.filter(F.col("reason").isNotNull()).select("topic", "part_no", "msg_offset", "msg_ts", "reason", "payload")


def quarantine(messages: DataFrame) -> DataFrame:
    """``rejected_messages``, each message once; they are few, so copies are removed last."""
    return rejected_messages(messages).dropDuplicates(MESSAGE_KEY)
