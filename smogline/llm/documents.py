"""Shared steps over tables of documents: one row per document, keyed by id and text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "doc_id bigint, text_hash bigint"


def texts(documents: DataFrame, end: str = "") -> DataFrame:
    """Ids, text hashes and whole texts, each followed by ``end``; a null text is empty.

    Other columns are left out. Id and hash together name a document, so that
    different texts under one id stay apart.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        (F.concat(text, F.lit(end)) if end else text).alias("text"),
    )


def same_document(a: DataFrame, b: DataFrame) -> Column:
    return (a["text_hash"] == b["text_hash"]) & a["doc_id"].eqNullSafe(b["doc_id"])
