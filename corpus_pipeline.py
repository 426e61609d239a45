"""Prepare a corpus for language-model training: filter, deduplicate, decontaminate and tokenise documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.contamination import find_contamination
from smogline.llm.exact_duplicates import exact_duplicates
from smogline.llm.near_duplicates import near_duplicates
from smogline.llm.pieces import encode_pieces, vocabulary_path
from smogline.llm.quality import score_quality, train_quality
from smogline.sources.tables import output_dir, read_table, write_parquet

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the stored labels, finds likelier good than bad."""
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model, tuple(COLUMNS)).where("score >= 0.5").select(*COLUMNS)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with exactly the same text; a null text counts as empty."""
    marked = docs.select(*COLUMNS, F.col("text").isNull().alias("missing"))
    found = exact_duplicates(marked, carry=("lang", "source", "n_chars", "missing")).where("kept")
    return found.withColumn("text", F.when(~F.col("missing"), F.col("text"))).select(*COLUMNS)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id", "node").distinct()
    keyed = docs.withColumn("node", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    return keyed.join(dropped, ["doc_id", "node"], "left_anti").select(*COLUMNS)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the stored benchmark items."""
    hit = find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(*COLUMNS)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    return encode_pieces(docs, vocabulary_path())


STAGES = [
    ("quality", good_documents),
    ("exact_duplicates", distinct_documents),
    ("near_duplicates", dissimilar_documents),
    ("contamination", clean_documents),
    ("pieces", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each writes its result and the next reads it.

    Null texts are treated as empty ones. Documents are told apart by id.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), output_dir(spark, f"corpus/{name}"))
    return docs
