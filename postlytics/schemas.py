"""Declared schemas of the JSON documents the jobs read.

Counts are declared as strings: the JSON reader then keeps the text of a
number as well as the content of a quoted number, and ``try_cast`` turns
either into a BIGINT (anything else becomes null).
"""

from __future__ import annotations

USER_FIELDS = (
    "id_str STRING, screen_name STRING, name STRING, location STRING, "
    "followers_count STRING, friends_count STRING, created_at STRING, "
    "verified BOOLEAN, protected BOOLEAN"
)

ORIGINAL_FIELDS = (
    "id_str STRING, text STRING, created_at STRING, retweet_count STRING, "
    "favorite_count STRING, reply_count STRING, quote_count STRING, "
    "is_quote_status BOOLEAN, possibly_sensitive BOOLEAN, "
    f"user STRUCT<{USER_FIELDS}>"
)

# One post as delivered by the feed, plus the two stream notice keys.
POST_PAYLOAD_DDL = (
    "created_at STRING, id_str STRING, text STRING, source STRING, lang STRING, "
    "timestamp_ms STRING, in_reply_to_status_id_str STRING, "
    "in_reply_to_user_id_str STRING, in_reply_to_screen_name STRING, "
    "retweet_count STRING, favorite_count STRING, is_quote_status BOOLEAN, "
    "quoted_status_id_str STRING, possibly_sensitive BOOLEAN, "
    f"user STRUCT<{USER_FIELDS}>, "
    f"retweeted_status STRUCT<{ORIGINAL_FIELDS}>, "
    "`limit` STRING, `delete` STRING"
)

# Time format of ``created_at`` ("Sun Mar 01 00:47:23 +0000 2026") once the
# leading day-of-week name is removed (Spark does not parse day names).
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


# JSON fields each derived column reads ("a.b" is field b of object a).  A
# job decodes only the fields its columns need, since from_json cannot be
# pruned by Catalyst once the parsed struct feeds several expressions.
ACCEPT_PATHS = ("id_str", "text", "user.id_str")
_RT = "retweeted_status.id_str"
COLUMN_PATHS = {
    "id": ("id_str",), "created_at": ("created_at",), "reply_to_id": ("in_reply_to_status_id_str",),
    "text": ("text",), "lang": ("lang",), "source": ("source",), "user_id": ("user.id_str",),
    "screen_name": ("user.screen_name",), "user_location": ("user.location",),
    "followers_count": ("user.followers_count",), "friends_count": ("user.friends_count",),
    "is_retweet": (_RT,), "own_retweet_count": ("retweet_count",), "own_favorite_count": ("favorite_count",),
    "raw": (),
    "retweet_count": (_RT, "retweeted_status.retweet_count"),
    "favorite_count": (_RT, "retweeted_status.favorite_count"),
    "reply_count": (_RT, "retweeted_status.reply_count"),
    "quote_count": (_RT, "retweeted_status.quote_count"),
    "is_quote": (_RT, "retweeted_status.is_quote_status"),
    "is_sensitive": (_RT, "retweeted_status.possibly_sensitive"),
    "popularity": (_RT, "retweeted_status.favorite_count", "user.followers_count"),
    "virality": (_RT, "retweeted_status.retweet_count", "user.followers_count"),
    "engagement": (_RT, "retweeted_status.favorite_count", "retweeted_status.retweet_count",
                   "user.followers_count"),
    "location": ("user.location",), "sentiment": ("text",),
}


def _prune(struct, paths):
    from pyspark.sql.types import StructField, StructType
    fields = []
    for f in struct.fields:
        rest = [p[1:] for p in paths if p[0] == f.name]
        if not rest:
            continue
        if any(len(r) == 0 for r in rest) or not isinstance(f.dataType, StructType):
            fields.append(f)
        else:
            fields.append(StructField(f.name, _prune(f.dataType, rest), f.nullable))
    return StructType(fields)


def payload_schema(paths=None):
    """The post payload schema, reduced to ``paths`` when given (None: all fields)."""
    from pyspark.sql.types import _parse_datatype_string
    full = _parse_datatype_string(POST_PAYLOAD_DDL)
    if paths is None:
        return full
    return _prune(full, [tuple(p.split(".")) for p in set(paths) | set(ACCEPT_PATHS)])


def paths_for(columns):
    """Fields needed for ``columns``; None when a column's needs are unknown."""
    needed = set()
    for c in columns:
        if c not in COLUMN_PATHS:
            return None
        needed.update(COLUMN_PATHS[c])
    return needed
