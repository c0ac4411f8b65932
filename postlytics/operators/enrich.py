"""The enriched post: parsed fields, retweet engagement, sentiment, region, ratios.

All enrichment is computed per message before deduplication.  It is a narrow
projection, so the same code serves a batch table and a micro-batch, and the
dedup exchange carries a few numbers per post instead of its text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions.geo import resolve_region
from postlytics.functions.numbers import lenient_bigint, ratio
from postlytics.functions.sentiment import post_score
from postlytics.operators.parse import accepted_messages, first_arrival

ENRICHED_COLUMNS = [
    "id", "user_id", "screen_name", "lang", "reply_to_id", "text", "followers_count",
    "friends_count", "user_location", "msg_ts", "retweet_count", "favorite_count",
    "reply_count", "quote_count", "is_quote", "is_sensitive", "sentiment", "location",
    "popularity", "virality",
]


def engagement_columns(p: Column | None = None) -> dict[str, Column]:
    """Counts and flags of the retweeted original, with defaults otherwise.

    Engagement describes the original while followers describe the poster; a
    post that is not a retweet (no key, or JSON null) has zero engagement.
    """
    p = F.col("p") if p is None else p
    rs = p["retweeted_status"]
    is_rt = rs.isNotNull()
    followers = lenient_bigint(p["user"]["followers_count"])
    retweets = F.when(is_rt, lenient_bigint(rs["retweet_count"])).otherwise(F.lit(0).cast("bigint"))
    favorites = F.when(is_rt, lenient_bigint(rs["favorite_count"])).otherwise(F.lit(0).cast("bigint"))
    return {
        "retweet_count": retweets,
        "favorite_count": favorites,
        "reply_count": F.when(is_rt, lenient_bigint(rs["reply_count"])),
        "quote_count": F.when(is_rt, lenient_bigint(rs["quote_count"])),
        "is_quote": F.when(is_rt, F.coalesce(rs["is_quote_status"], F.lit(False))).otherwise(F.lit(False)),
        "is_sensitive": F.when(is_rt, F.coalesce(rs["possibly_sensitive"], F.lit(False))).otherwise(F.lit(False)),
        "popularity": ratio(favorites, followers),
        "virality": ratio(retweets, followers),
        "engagement": ratio(favorites, followers) + ratio(retweets, followers),
    }


def enrichment_columns(lexicon: Column | None, p: Column | None = None) -> dict[str, Column]:
    """Engagement, region and (with a literal lexicon) sentiment, per message."""
    p = F.col("p") if p is None else p
    cols = engagement_columns(p)
    cols["location"] = resolve_region(p["user"]["location"])
    if lexicon is not None:
        cols["sentiment"] = post_score(p["text"], lexicon)
    return cols


def enriched_messages(messages: DataFrame, lexicon: Column | None,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """Accepted messages with the enriched columns (no shuffle).

    With ``columns``, only those are built and only their JSON fields decoded.
    """
    return accepted_messages(messages, enrichment_columns(lexicon), columns)


def enrich_posts(messages: DataFrame, lexicon: Column | None,
                 columns: Sequence[str] = ENRICHED_COLUMNS) -> DataFrame:
    """One enriched row per distinct post id, from its first accepted message.

    Only ``columns`` travel through the dedup exchange; Catalyst prunes the
    JSON fields and expressions nobody asked for.
    """
    cols = list(columns)
    return first_arrival(enriched_messages(messages, lexicon, cols), "id", cols)
