"""Resolve a free-text user location to a US or Canadian region code."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

FALLBACK_REGION = "USA"

# Region gazetteer: lower-case full name and postal code of the 50 US states,
# the District of Columbia, four territories, three armed-forces codes and
# thirteen Canadian provinces and territories (71 entries, alphabetical).
REGIONS = [
    ("alabama", "AL"), ("alaska", "AK"), ("alberta", "AB"), ("american samoa", "AS"),
    ("arizona", "AZ"), ("arkansas", "AR"), ("armed forces (ae)", "AE"),
    ("armed forces americas", "AA"), ("armed forces pacific", "AP"),
    ("british columbia", "BC"), ("california", "CA"), ("colorado", "CO"),
    ("connecticut", "CT"), ("delaware", "DE"), ("district of columbia", "DC"),
    ("florida", "FL"), ("georgia", "GA"), ("guam", "GU"), ("hawaii", "HI"),
    ("idaho", "ID"), ("illinois", "IL"), ("indiana", "IN"), ("iowa", "IA"),
    ("kansas", "KS"), ("kentucky", "KY"), ("louisiana", "LA"), ("maine", "ME"),
    ("manitoba", "MB"), ("maryland", "MD"), ("massachusetts", "MA"),
    ("michigan", "MI"), ("minnesota", "MN"), ("mississippi", "MS"),
    ("missouri", "MO"), ("montana", "MT"), ("nebraska", "NE"), ("nevada", "NV"),
    ("new brunswick", "NB"), ("new hampshire", "NH"), ("new jersey", "NJ"),
    ("new mexico", "NM"), ("new york", "NY"), ("newfoundland", "NF"),
    ("north carolina", "NC"), ("north dakota", "ND"),
    ("northwest territories", "NT"), ("nova scotia", "NS"), ("nunavut", "NU"),
    ("ohio", "OH"), ("oklahoma", "OK"), ("ontario", "ON"), ("oregon", "OR"),
    ("pennsylvania", "PA"), ("prince edward island", "PE"), ("puerto rico", "PR"),
    ("quebec", "QC"), ("rhode island", "RI"), ("saskatchewan", "SK"),
    ("south carolina", "SC"), ("south dakota", "SD"), ("tennessee", "TN"),
    ("texas", "TX"), ("utah", "UT"), ("vermont", "VT"), ("virgin islands", "VI"),
    ("virginia", "VA"), ("washington", "WA"), ("west virginia", "WV"),
    ("wisconsin", "WI"), ("wyoming", "WY"), ("yukon territory", "YT"),
]


def region_lookup() -> Column:
    """One literal map keyed by lower-case name and by lower-case code.

    Names and codes never collide, so probing one map with a candidate string
    is the same as trying it first as a name and then as a code.
    """
    entries = [(name, code) for name, code in REGIONS] + [(code.lower(), code) for _, code in REGIONS]
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(entries)])


def resolve_region(location: Column, fallback: str = FALLBACK_REGION) -> Column:
    """Region code of a free-text location; the first match wins.

    Candidates, in order: the whole lower-cased string, then each token from
    the left after splitting at every single comma or space.  Nothing is
    trimmed, empty tokens never match, and null or unmatched gives the fallback.
    """
    lowered = F.lower(location)
    candidates = F.concat(F.array(lowered), F.split(lowered, "[, ]", -1))
    lookup = region_lookup()
    hits = F.filter(F.transform(candidates, lambda c: F.try_element_at(lookup, c)),
                    lambda code: code.isNotNull())
    return F.coalesce(F.get(hits, 0), F.lit(fallback))
