"""Assign rows to shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.sources.tables import output_dir, read_table, write_parquet


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key.

    A key draws a growing series of shard numbers from its own random sequence;
    the last one below ``shards`` is its shard. One more shard therefore moves a
    key only if the new shard is the next of its series.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    drawn = np.zeros(len(state), np.int64)
    open_ = np.arange(len(state))
    while len(open_):
        shard[open_] = drawn[open_]
        state[open_] = state[open_] * np.uint64(2862933555777941757) + np.uint64(1)
        share = (state[open_] >> np.uint64(33)).astype(np.float64) + 1
        drawn[open_] = ((shard[open_] + 1) * (2.0**31 / share)).astype(np.int64)
        open_ = open_[drawn[open_] < shards]
    return shard.astype(np.int32)


def shard_of(key, shards: int):
    """Column with the shard of a bigint key column without nulls."""
    return F.pandas_udf(lambda keys: pd.Series(jump_hash(keys.to_numpy(), shards)), "int")(key)


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Give every document a shard that depends on its id and the number of shards only.

    Returns one row per input row: doc_id, size (UTF-8 bytes of the text plus 16
    for the record), text_crc32, shard, slot (its place in the shard, from 0
    without gaps) and grown_shard, the shard it would have with one more. Rows
    that change shard then all move to the new one.

    A null text has no bytes; a null id counts as 0. Repeated rows share a shard
    and have slots of their own. An empty table gives an empty result; other
    columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(0).cast("long"))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(key, shards).alias("shard"),
        shard_of(key, shards + 1).alias("grown_shard"),
        F.spark_partition_id().alias("block"),
    )
    # Places are numbered within blocks, the input's partitions, so that no task sorts a whole shard.
    placed = write_parquet(rows, output_dir(documents.sparkSession, "shards"))
    blocks = placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32"))
    return placed.withColumn("place", place).join(offsets, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"), "grown_shard"
    )


def shard_report(spark, data_dir: str) -> DataFrame:
    """The place of every document in 40 shards, and its shard if there were 41."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
