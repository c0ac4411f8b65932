"""Reply threads: roots, captured replies, arrival chunks and root resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.text import tokens
from postlytics.functions.times import utc_hour
from postlytics.operators.numbering import number_in_order
from postlytics.operators.parse import SEQ_COLUMNS


def root_authors(posts: DataFrame, roots: DataFrame) -> DataFrame:
    """(root_id, root_author) for the roots present among the posts."""
    found = posts.join(roots.select(F.col("term").alias("id")), "id", "left_semi")
    return found.select(F.col("id").alias("root_id"), F.col("screen_name").alias("root_author"))


def mentioning_replies(replies: DataFrame, authors: DataFrame) -> DataFrame:
    """Replies that mention their root's author ('@' + lower-cased screen name)."""
    joined = replies.join(authors, replies["reply_to_id"] == authors["root_id"])
    mention = F.concat(F.lit("@"), F.lower(F.col("root_author")))
    return joined.filter(F.array_contains(tokens(F.col("text")), mention))


def chunk_replies(replies: DataFrame, n: int, root_col: str = "reply_to_id") -> DataFrame:
    """Number replies per root in arrival order (rn from 1); chunk = (rn - 1) div n.

    The replies of each hour are numbered on their own and the hours' counts are added up,
    so a root that draws a third of all replies is spread over many tasks.
    """
    order = [F.col(c) for c in (*SEQ_COLUMNS, "id")]
    numbered = number_in_order(replies, [root_col], order, utc_hour("msg_ts"), "rn")
    return numbered.withColumn("chunk", F.floor((F.col("rn") - 1) / F.lit(n)).cast("bigint"))


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Top post of each post's conversation and its depth, by pointer jumping.

    ``edges`` has (id, parent) with parent null for a post that is not a reply
    or whose parent is absent.  Each round replaces a post's ancestor by the
    ancestor's ancestor, so a chain of length L is resolved in log2(L) rounds of
    one join each.  A post still unresolved after more rounds than a chain of
    all posts could need lies on or behind a cycle and gets null root and depth.
    """
    state = edges.select("id", F.col("parent").alias("anc"),
                         F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("depth"))
    total = edges.count()
    rounds = max(1, total.bit_length() + 1)
    for _ in range(rounds):
        open_rows = state.filter(F.col("anc").isNotNull())
        nxt = state.select(F.col("id").alias("anc"), F.col("anc").alias("anc2"), F.col("depth").alias("d2"))
        stepped = open_rows.join(nxt, "anc", "left").select(
            "id",
            F.when(F.col("anc2").isNotNull(), F.col("anc2")).otherwise(F.col("anc")).alias("anc"),
            (F.col("depth") + F.coalesce(F.col("d2"), F.lit(0))).alias("depth"),
            F.col("anc2").isNotNull().alias("moved"))
        done = state.filter(F.col("anc").isNull()).select("id", "anc", "depth", F.lit(False).alias("moved"))
        state = stepped.unionByName(done)
        # Cut the growing lineage with a reliable checkpoint in the shared folder.
        state = state.checkpoint()
        if state.filter("moved").limit(1).count() == 0:
            break
        state = state.drop("moved")
    # A post whose ancestor has no parent is resolved: the ancestor is its root.
    final = state.drop("moved") if "moved" in state.columns else state
    parents = edges.select(F.col("id").alias("anc"), F.col("parent").alias("anc_parent"))
    resolved = final.join(parents, "anc", "left")
    is_root = F.col("anc").isNull()
    ok = is_root | F.col("anc_parent").isNull()
    return resolved.select(
        "id",
        F.when(is_root, F.col("id")).when(ok, F.col("anc")).alias("root_id"),
        F.when(ok, F.col("depth")).cast("int").alias("depth"))
