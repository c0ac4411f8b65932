"""Text expressions: tokens, corpus cleaning, hashing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hashtag, mention or word: an optional '#' or '@' then letters, digits or
# underscores, matched in lower-cased text.
TOKEN_PATTERN = r"[#@]?[\p{L}\p{N}_]+"

# ASCII white space: space, tab, newline, carriage return, form feed, vertical tab.
ASCII_SPACE_CLASS = r"[ \t\n\r\f\x0B]"
NON_SPACE_RUN = r"[^ \t\n\r\f\x0B]+"


def tokens(text: Column) -> Column:
    """Hashtags, mentions and words of a text, lower-cased, in text order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def hashtags(text: Column) -> Column:
    """Distinct hashtags (tokens starting with '#', longer than one character)."""
    return F.array_distinct(F.filter(tokens(text), lambda t: t.startswith("#") & (F.length(t) > 1)))


def whitespace_token_count(text: Column) -> Column:
    """Number of maximal runs of non-ASCII-white-space characters."""
    return F.regexp_count(text, F.lit(NON_SPACE_RUN)).cast("int")


def strip_non_ascii(text: Column) -> Column:
    """Delete every character above U+007F; no transliteration."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", "")


def clean_corpus_text(text: Column) -> Column:
    """Corpus cleaning, in this order: newline runs, URLs, then mentions.

    Nothing is replaced by a space, so words on either side of a deleted part
    fuse, and a mention rule also cuts an e-mail address at its '@'.
    """
    no_newlines = F.regexp_replace(text, r"\n+", "")
    no_urls = F.regexp_replace(no_newlines, r"http[^ \t\n\r\f\x0B]*", "")
    return F.regexp_replace(no_urls, r"@[^ \t\n\r\f\x0B]*", "")


def add_markers(text: Column) -> Column:
    """Wrap a text in start and end markers without spaces."""
    return F.concat(F.lit("<SOT>"), text, F.lit("<EOT>"))


def seeded_hex(seed: str, value: Column) -> Column:
    """Lower-case hex md5 of ``seed + ':' + value`` (UTF-8)."""
    return F.md5(F.concat(F.lit(f"{seed}:"), value))


def hash_fraction_keep(seed: str, value: Column, fraction: float) -> Column:
    """True when the first 8 hex digits of the seeded md5 fall below fraction * 2^32.

    The decision depends on the value alone, so the sample of a superset
    contains the sample of any subset, on any partitioning.
    """
    bucket = F.conv(F.substring(seeded_hex(seed, value), 1, 8), 16, 10).cast("double")
    return bucket < F.lit(float(fraction) * float(1 << 32))


def json_string_literal(text: Column) -> Column:
    """A text written as a JSON string literal, quotes included, UTF-8 kept."""
    return F.regexp_replace(F.regexp_replace(F.to_json(F.array(text)), r"^\[", ""), r"\]$", "")
