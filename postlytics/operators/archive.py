"""The post and user archive: timeline posts, new users and posts, loads.

The archive never forgets an id, so uniqueness is kept with anti joins on
the key columns of what is stored (only the keys are read), not with state
inside a stream.  Each load writes users before posts; every folder it writes
belongs to one load id, so a rerun of the same load changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.operators.parse import decode_posts, first_arrival, post_columns
from postlytics.sources.fs import exists, write_once

# Order in which a timeline fetch returned its posts; "first" follows it.
FETCH_ORDER = ["fetched_at", "fetch_id", "page", "item_no"]


def timeline_rows(timeline: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Accepted timeline posts (one row per returned post, repeats included)."""
    decoded = decode_posts(timeline)
    cols = {**post_columns(), **(extra or {})}
    return decoded.select("requested_uid", *FETCH_ORDER,
                          *[expr.alias(name) for name, expr in cols.items()])


def normalize_posts(rows: DataFrame) -> DataFrame:
    """(id, user_id, post_doc): each post once, its author as a reference."""
    first = first_arrival(rows, "id", ["id", "user_id", "raw"], FETCH_ORDER)
    members = F.expr("variant_get(parse_json(raw), '$', 'map<string,variant>')")
    ref = F.parse_json(F.to_json(F.struct(F.lit("users").alias("$ref"), F.col("user_id").alias("$id"))))
    replaced = F.map_concat(F.map_filter(members, lambda k, v: k != F.lit("user")),
                            F.create_map(F.lit("user"), ref))
    return first.select("id", "user_id", F.to_json(replaced).alias("post_doc"))


def new_users(rows: DataFrame, stored_user_ids: DataFrame, order=FETCH_ORDER) -> DataFrame:
    """Users not yet stored (by id string), from their first post in ``order``."""
    fresh = rows.join(stored_user_ids.select(F.col("id_str").alias("user_id")), "user_id", "left_anti")
    first = first_arrival(fresh, "user_id", ["user_id", "screen_name", "followers_count"], order)
    return first.select(F.col("user_id").try_cast("bigint").alias("user_id"), "screen_name",
                        "followers_count")


def new_posts(rows: DataFrame, stored_post_ids: DataFrame, order=FETCH_ORDER) -> DataFrame:
    """Posts not yet stored (by id string), from their first occurrence in ``order``."""
    fresh = rows.join(stored_post_ids.select(F.col("id_str").alias("id")), "id", "left_anti")
    first = first_arrival(fresh, "id", ["id", "user_id", "own_retweet_count", "own_favorite_count",
                                        "fetched_at"], order)
    return first.select(F.col("id").try_cast("bigint").alias("post_id"),
                        F.col("user_id").try_cast("bigint").alias("user_id"),
                        "own_retweet_count", "own_favorite_count", "fetched_at")


def failed_fetches(fetch_log: DataFrame) -> DataFrame:
    """One record per failed fetch (status other than 200), no deduplication."""
    return fetch_log.filter(F.col("status_code") != 200).select("fetch_id", "uid", "status_code")


def read_loads(spark, path: str) -> DataFrame:
    """All loads of an archive table; ``load_id`` stays the text it was given, so 01 and 1 are two loads."""
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name == "load_id" else f.dataType)
                           for f in spark.read.parquet(path).schema])
    return spark.read.schema(schema).parquet(path)


def archive_keys(spark, archive_dir: str, table: str, key: str, base: DataFrame | None,
                 exclude_load: str) -> DataFrame:
    """Stored keys of one archive table: the base table plus earlier loads."""
    parts = []
    if base is not None:
        parts.append(base.select(F.col(key).cast("string").alias("id_str")))
    path = f"{archive_dir}/{table}"
    if exists(spark, path):
        loads = read_loads(spark, path).filter(F.col("load_id") != exclude_load)
        parts.append(loads.select(F.col(key).cast("string").alias("id_str")))
    if not parts:
        return spark.createDataFrame([], "id_str STRING")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_into_archive(rows: DataFrame, fetch_log: DataFrame | None, archive_dir: str, load_id: str,
                      stored_users: DataFrame | None = None,
                      stored_posts: DataFrame | None = None, order=FETCH_ORDER) -> None:
    """Append one load to the archive: users first, then posts, then failures.

    ``stored_users``/``stored_posts`` are archive tables kept elsewhere (only
    their ``id_str`` is read).  Folders are ``<table>/load_id=<load_id>``; a
    committed folder is never rewritten, so rerunning a load changes nothing.
    """
    spark = rows.sparkSession
    users_seen = archive_keys(spark, archive_dir, "users", "user_id", stored_users, load_id)
    users = new_users(rows, users_seen, order)
    write_once(users, f"{archive_dir}/users/load_id={load_id}")
    posts_seen = archive_keys(spark, archive_dir, "posts", "post_id", stored_posts, load_id)
    posts = new_posts(rows, posts_seen, order)
    write_once(posts, f"{archive_dir}/posts/load_id={load_id}")
    if fetch_log is not None:
        failed = failed_fetches(fetch_log)
        if exists(spark, f"{archive_dir}/failed_users"):
            earlier = read_loads(spark, f"{archive_dir}/failed_users").filter(F.col("load_id") != load_id)
            failed = failed.join(earlier.select("fetch_id"), "fetch_id", "left_anti")
        write_once(failed, f"{archive_dir}/failed_users/load_id={load_id}")


def archived_posts(spark, archive_dir: str, stored_posts: DataFrame | None) -> DataFrame:
    """The post archive after the loads: (post_id, user_id, origin)."""
    out = None
    if stored_posts is not None:
        out = stored_posts.select("post_id", "user_id", F.lit("stored").alias("origin"))
    if exists(spark, f"{archive_dir}/posts"):
        loaded = spark.read.parquet(f"{archive_dir}/posts").select(
            "post_id", "user_id", F.lit("new").alias("origin"))
        out = loaded if out is None else out.unionByName(loaded)
    return out
