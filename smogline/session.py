"""Recommended Spark settings for running the jobs on a cluster.

Nothing here is applied implicitly; pass the settings to your session builder.
"""

from __future__ import annotations

import math

# Target bytes per shuffle partition and per scan split.
PARTITION_BYTES = 128 * 1024 * 1024


def cluster_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings sized for ``input_bytes`` of Parquet input on ``total_cores`` executor cores.

    Shuffle partitions start at about one per 128 MB of input (at least two
    waves of tasks) and adaptive execution coalesces them at run time; skewed
    partitions of sort-merge joins are split by adaptive execution as well.
    """
    partitions = max(2 * total_cores, math.ceil(input_bytes / PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        # Lookup tables are broadcast explicitly after a size check; keep the
        # automatic threshold modest so large sides are never broadcast by accident.
        "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
    }


def configure(builder, input_bytes: int, total_cores: int):
    """Apply ``cluster_conf`` to a ``SparkSession.Builder`` and return it."""
    for key, value in cluster_conf(input_bytes, total_cores).items():
        builder = builder.config(key, value)
    return builder
