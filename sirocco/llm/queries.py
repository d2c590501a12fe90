"""The operators applied to whole tables, each returning a compact result to compare and store."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirocco.llm import (
    byte_bpe, centroids, decontamination, filter_audit, html_extraction, language_id, line_dedup, packing, quality, secret_scan, sharding,
    simhash, warc,
)
from sirocco.session import saved, scratch_dir


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def test_passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words that stand in a passage of a benchmark item, and those items."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    found = decontamination.find_test_passages(docs, _table(spark, data_dir, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def documents_in_equal_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    placed = sharding.balanced_shards(_table(spark, data_dir, "documents", "doc_id", "text"))
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def captures_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives, read back and assembled to one capture."""
    path = scratch_dir(spark, "captures")
    warc.write_captures(_table(spark, data_dir, "pages", "page_id", "url", "html"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path)).select(
        F.expr("try_cast(regexp_extract(cast(metadata.payload as string), 'page-id: (.*)', 1) as bigint)").alias("page_id"),
        F.col("response.payload_length").alias("payload_bytes"), "response.payload_digest", F.col("response.type").alias("record_type"),
        "response.record_id", F.col("response.refers_to").alias("refers_to_record"),
    )
    captures = saved(captures, "assembled")
    shown = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    responses = captures.filter("record_type = 'response'")
    stored = responses.select(F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to")).distinct()
    revisits = captures.filter("record_type = 'revisit'").join(stored, "refers_to_record", "left")
    return responses.select(*shown, F.lit(None).cast("bigint").alias("refers_to")).unionByName(revisits.select(*shown, "refers_to"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens packed into sequences of 1024."""
    pieces = packing.pack_examples(_table(spark, data_dir, "documents", "doc_id", "text"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, and how many the fixed patterns find."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train_on_sample(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    fixed = F.filter("secrets", lambda x: x["kind"] != secret_scan.FIELD)
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS),
        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents", "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with repeated multi-line passages removed after their first occurrence."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text", "n_chars")
    clean = line_dedup.remove_repeated_chunks(docs)
    return clean.select("doc_id", "text", (F.col("n_chars") - F.length("text")).alias("removed_chars"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality counts and whether the calibrated rules keep it."""
    docs = _table(spark, data_dir, "documents", "doc_id", "lang", "text")
    measured = saved(quality.measure(docs).drop("text"), "quality-counts")
    cutoffs = quality.learn_cutoffs(measured, _table(spark, data_dir, "labels", "doc_id", "quality"))
    return quality.judge(measured, cutoffs).drop("lang", "n_lines", "n_capitals")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _table(spark, data_dir, "documents", "doc_id", "text", "lang").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = language_id.train_on_sample(docs.filter(~F.col("held_out")))
    return language_id.identify_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    found = html_extraction.extract_main_text(_table(spark, data_dir, "pages", "page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids, and of the text that they decode to."""
    tokens = byte_bpe.encode(_table(spark, data_dir, "documents", "doc_id", "text")).drop("text")
    listed = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    tokens = tokens.select("*", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(listed.cast("binary"), 256).alias("ids_sha256"))
    return byte_bpe.decode(tokens).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order.

    They reject A texts under 50 words, B those that repeat many words, C those with many capitals, D those with
    a markup symbol, and E copies of an earlier document.
    """
    docs = _table(spark, data_dir, "documents", "doc_id", "source", "text").withColumn("text_key", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    measured = saved(filter_audit.measure_text(docs).drop("text"), "filter-counts")
    labels = _table(spark, data_dir, "labels", "doc_id", "quality", "toxic").groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = filter_audit.later_copies(measured).join(labels, F.col("doc_id") == F.col("labelled_id"), "left")
    failures = {
        "A": F.col("n_words") < 50,
        "B": 100 * F.col("n_distinct_words") < 65 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 5 * F.col("n_characters"),
        "D": F.col("n_symbols") > 0,
        "E": F.col("is_copy"),
    }
    return filter_audit.audit(judged, failures, "source", F.col("good"), F.col("toxic"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds, each vector with its distance and the sums of distances."""
    vectors = centroids.whole_vectors(_table(spark, data_dir, "embeddings", "vec_id", "embedding"), "embedding", size=64, scale=1024)
    drawn = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    assigned, means = centroids.cluster(vectors, "embedding", drawn)
    sums = {r["cluster"]: r["n"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    digests = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in means.tolist()]
    rows = [(i, sums.get(i, 0), sum(sums.values()), x) for i, x in enumerate(digests)]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.drop("embedding").join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
