"""Watched terms (tags, accounts, tracked words, root posts, regions) and matching.

Term lists come from a table and are joined, never collected; Spark
broadcasts a list when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.text import tokens

def watch_list(watch_terms: DataFrame, kind: str) -> DataFrame:
    """Distinct normalised terms of one kind, as column ``term``.

    tag: trimmed, lower-cased, '#' added when missing; track: trimmed and
    lower-cased; account: trimmed, one leading '@' removed; root: trimmed;
    region: as stored.
    """
    raw = watch_terms.filter(F.col("kind") == kind).select("term")
    t = F.trim(F.col("term"))
    if kind == "tag":
        low = F.lower(t)
        term = F.when(low.startswith("#"), low).otherwise(F.concat(F.lit("#"), low))
    elif kind == "track":
        term = F.lower(t)
    elif kind == "account":
        term = F.regexp_replace(t, "^@", "")
    elif kind == "root":
        term = t
    else:
        term = F.col("term")
    return raw.select(term.alias("term")).filter(F.col("term").isNotNull()).distinct()


def token_matches(posts: DataFrame, terms: DataFrame, id_col: str = "id",
                  text_col: str = "text") -> DataFrame:
    """(id, term) for every term equal to one of the post's tokens.

    Tokens are exploded per post and equi-joined to the term list.
    """
    exploded = posts.select(F.col(id_col).alias("_id"),
                            F.explode(F.array_distinct(tokens(F.col(text_col)))).alias("term"))
    return exploded.join(terms, "term").select(F.col("_id").alias(id_col), "term")


def mentions_any(posts: DataFrame, terms: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """The posts that contain any term, each once, with all their columns; they are read only once."""
    exploded = posts.withColumn("_term", F.explode(F.array_distinct(tokens(F.col(text_col)))))
    matched = exploded.join(terms.select(F.col("term").alias("_term")), "_term", "left_semi")
    return matched.dropDuplicates([id_col]).drop("_term")
