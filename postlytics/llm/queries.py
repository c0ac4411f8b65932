"""Named corpus jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.copies import find_copies
from postlytics.llm.language import detect_language, learn_languages
from postlytics.llm.lines import drop_repeated_lines
from postlytics.llm.packing import CAPACITY, pack
from postlytics.llm.passages import drop_repeated_passages
from postlytics.llm.quality import accepted, base_failed, certify_cutoffs, text_counts
from postlytics.llm.resampling import resample
from postlytics.llm.sharding import assign_shards
from postlytics.llm.similar import link_similar
from postlytics.llm.tokens import decode_ids, encode_text
from postlytics.llm.toxicity import learn_toxicity, score_toxicity
from postlytics.llm.warc import payload_digest, read_archive, write_archive
from postlytics.session import checkpoint_root, scratch_path
from postlytics.sources.tables import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return read_table(spark, data_dir, "documents")


def _fold(folds: int) -> Column:
    """Part of the table to which a document belongs, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put documents into 8 shards with equal row counts, keeping equal texts together."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    nodes = _documents(spark, data_dir).select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("hub")).checkpoint()
    return assign_shards(nodes, 8).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                          F.lit(None).cast("int").alias("grown_shard"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw pages as WARC archives, read them back, and report the payload of each page."""
    checkpoint_root(spark)
    path = scratch_path(spark, "warc")
    write_archive(read_table(spark, data_dir, "pages"), path)
    page = lambda uri: F.regexp_replace(uri, "^urn:page:", "").cast("long")
    read = read_archive(spark, path).select(
        page(F.col("record_id")).alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"), "record_type", page(F.col("refers_to")).alias("refers_to")).checkpoint()
    response = read.where("record_type = 'response'")
    revisit = read.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    target = response.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    return response.unionByName(revisit.join(target, "refers_to", "left"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw the held-out fifth."""
    documents = _documents(spark, data_dir)
    model = learn_toxicity(documents.where(_fold(5) != 0), read_table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", (_fold(5) == 0).alias("held_out"), score_toxicity(F.col("text"), model).alias("s"))
    return scored.select("doc_id", "held_out", F.col("s.score").alias("score"), (F.col("s.score") >= 0.5).cast("int").alias("predicted"),
                         "s.worst_start", "s.worst_score")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with equal texts and the one of each group that stays."""
    return find_copies(_documents(spark, data_dir))


def cut_pieces(documents: DataFrame, capacity: int = CAPACITY, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Token ids of each document and id 0 after them, cut into pieces of at most ``capacity`` ids; the first may be shorter.

    Returns ``key``, ``piece``, ``start``, ``length`` and the ``ids`` as little-endian 32-bit numbers.
    """
    ids = documents.select(key, F.concat(encode_text(text), F.lit(bytearray(4))).alias("_ids")).withColumn("_n", F.length("_ids") / 4)
    ids = ids.withColumn("_first", (F.pmod(F.col("_n") - 1, F.lit(capacity)) + 1).cast("int"))
    ids = ids.select("*", F.explode(F.sequence(F.lit(0), (F.ceil(F.col("_n") / capacity) - 1).cast("int"))).alias("piece"))
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("_first") + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, F.col("_first")).otherwise(capacity)
    return ids.select(key, "piece", start.cast("long").alias("start"), length.cast("long").alias("length"),
                      F.col("_ids").substr((start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"))


def place_documents(documents: DataFrame) -> DataFrame:
    """The sequence and offset of every piece of ``documents``, with a checksum of its token ids."""
    pieces = cut_pieces(documents).withColumn("ids_crc32", F.crc32("ids")).drop("ids").checkpoint()
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", F.col("offset").cast("long").alias("offset"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return place_documents(_documents(spark, data_dir))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that a document with a smaller id already holds."""
    kept = drop_repeated_lines(_documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count junk in every document and reject above cutoffs certified on the labelled ones."""
    counted = _documents(spark, data_dir).select("doc_id", text_counts(F.col("text")).alias("counts")).checkpoint()
    good = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("_good"))
    cutoffs = certify_cutoffs(counted.join(good, "doc_id"), F.col("_good") == 1)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return counted.select("doc_id", *[F.col(f"counts.{n}") for n in names], base_failed(F.col("counts")).alias("base_failed"),
                          accepted(F.col("counts"), cutoffs).alias("kept"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the language of every document; a quarter of them is never learnt from."""
    documents = _documents(spark, data_dir)
    learnt = learn_languages(documents.where(_fold(4) != 2))
    found = documents.select("doc_id", (_fold(4) == 2).alias("held_out"), detect_language(F.col("text"), learnt).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids, decode them again, and report digests of both."""
    ids = _documents(spark, data_dir).select("doc_id", encode_text("text").alias("ids"))
    return ids.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(decode_ids("ids"), 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80 % of their 5-word shingles."""
    return link_similar(_documents(spark, data_dir))


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the 5 % of documents whose wording comes closest to the benchmark texts."""
    drawn = resample(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def clean_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 bytes and more that documents with smaller ids already hold."""
    kept = drop_repeated_passages(_documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
