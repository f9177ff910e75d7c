"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and ``run`` writes
every stage's result to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm import bpe, exact_dedup, language_id, near_duplicates, packing, secret_scan
from stridelake.session import new_run_folder
from stridelake.sources.tables import read_table


ROW = "_pipeline_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number for each row, since ids may repeat or be null.

    A stored table gives its rows the same numbers each time a stage reads it.
    """
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def _order() -> Column:
    """Which of several alike documents stays: the smallest id, and a null id only without others."""
    return F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", ROW)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set the language of every document and drop those whose language cannot be told.

    Texts that are null or have no letter go. Where no document names its language,
    none can be learned, and all others stay as they are.
    """
    profiles = language_id.train_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = _numbered(docs)
    found = language_id.identify(rows, profiles, ROW).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return rows.join(found.select(F.col("id").alias(ROW), F.col("lang_pred").alias("_lang")), ROW).withColumn("lang", F.col("_lang")).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group with equal texts; null and empty ones are equal."""
    rows = _numbered(docs)
    kept = exact_dedup.duplicate_classes(rows.select(_order().alias("order"), "text"), "order").where("kept")
    return rows.join(kept.select(F.col("id")[ROW].alias(ROW)), ROW, "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group whose five-word shingles are alike to 80 percent; texts without words stay."""
    rows = _numbered(docs)
    classes = near_duplicates.near_duplicate_classes(rows, id_column=ROW).select(F.col("id").alias(ROW), "component_id")
    kept = rows.select(ROW, "doc_id").join(classes, ROW).groupBy("component_id").agg(F.min(_order()).alias("order"))
    return rows.join(kept.select(F.col("order")[ROW].alias(ROW)), ROW, "left_semi").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in every text; all documents stay, null and empty texts as they are."""
    rows = _numbered(docs)
    spans = secret_scan.find_secrets(rows, ROW).where(F.size("spans") > 0).select(F.col("id").alias(ROW), F.col("spans").alias("_spans"))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(secret_scan.redact(F.col("text"), F.col("_spans")))
    return rows.join(spans, ROW, "left").withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, bpe.tokenizer_path("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language ID", identify_languages),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
