"""Exact deduplication of texts by content hash, confirmed byte by byte."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def normalise_blanks(text):
    """The text with every run of ASCII white space made one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: which document stays of all those with an equal text.

    Texts are equal when they are identical after ``normalise_blanks``. Rows are
    grouped by a 128-bit content hash together with the text itself, so equal
    hashes of different texts never merge. Copies shrink to one row per task
    before the shuffle, whatever the size of a group; texts cross the network
    once, and the way back to the documents carries digests only.

    Returns ``id, keep_id, group_size, kept, text_sha256``. A null text counts as
    empty, so null and blank-free empty texts are one group. Other columns of
    ``docs`` are ignored. Rows repeating an id are counted one by one and share
    their result; a null id is never chosen to stay while another exists. An
    empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).alias("id"), normalise_blanks(F.col(text_column)).alias("body"))
    classes = (
        texts.select("id", F.unhex(F.md5("body")).alias("digest"), "body")
        .groupBy("digest", "body")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.col("digest").alias("class_digest"), F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = texts.select("id", F.unhex(F.md5("body")).alias("digest"), F.sha2("body", 256).alias("sha256"))
    same = (F.col("digest") == F.col("class_digest")) & (F.col("sha256") == F.col("text_sha256"))
    return members.join(classes, same).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
