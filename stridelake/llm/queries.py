"""Named queries over stored tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm import bpe, cover_tree, exact_dedup, language_id, licences, mtree, near_duplicates, ngram_lm, packing, secret_scan, warc
from stridelake.session import new_run_folder
from stridelake.sources.tables import read_table


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays and the size of its group."""
    docs = read_table(spark, base_dir, "documents")
    return exact_dedup.duplicate_classes(docs).withColumnRenamed("id", "doc_id")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    docs = read_table(spark, base_dir, "documents")
    found = secret_scan.find_secrets(docs)
    names = F.array(*map(F.lit, secret_scan.KINDS))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("rule_spans", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    return found.select(
        F.col("id").alias("doc_id"), *(count(k).alias(f"n_{k}") for k in secret_scan.KINDS[:3]),
        F.sha2(listed("rule_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def bpe_round_trip(spark: SparkSession, base_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    path = bpe.tokenizer_path(tokenizer)
    encoded = bpe.encode(read_table(spark, base_dir, "documents"), path)
    return bpe.decode(encoded, path).select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Place of every document, or piece of a long one, in sequences of 2048 tokens."""
    docs = read_table(spark, base_dir, "documents")
    return packing.pack_documents(docs, bpe.tokenizer_path(tokenizer)).withColumnRenamed("id", "doc_id")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of documents whose sets of three-word shingles are alike to 90 percent."""
    docs = read_table(spark, base_dir, "documents")
    return near_duplicates.near_duplicate_classes(docs, words=3, percent=90).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, base_dir, "documents")
    profiles = language_id.train_profiles(docs.where(~held_out))
    return language_id.identify(docs, profiles).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, base_dir: str, shortest_revisit: int = 1000) -> DataFrame:
    """Write all pages as web archives, repeated payloads as revisits, and list the records read back."""
    pages = read_table(spark, base_dir, "pages").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    first = (pages.where(F.octet_length("payload") >= shortest_revisit).groupBy("digest")
             .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    record = lambda page: F.concat(F.lit("urn:page:"), page)
    again = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    folder = new_run_folder(spark, "archives")
    warc.write_archives(pages.join(first, "digest", "left").select(
        record(F.col("page_id")).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(again, record(F.col("first"))).alias("refers_to"), "payload"), folder)
    page = lambda name: F.substring_index(name, ":", -1).cast("long")
    return warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))


def document_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under a bigram model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = read_table(spark, base_dir, "documents")
    model = ngram_lm.train(docs.where(~held_out))
    return ngram_lm.score(docs, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.words + model.texts).cast("long").alias("train_tokens"),
        "base_score", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str, scale: int = 1024) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others, in whole numbers."""
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, base_dir, "embeddings").where(usable).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    found = mtree.top_inner_products(vectors.where("id % 100 = 0"), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def licence_paragraphs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paragraphs of all documents that state a licence, with its family."""
    return licences.find_licences(read_table(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and component of every embedding among those of its label with a cosine of 0.93 or more."""
    found = cover_tree.near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
                        F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"))
