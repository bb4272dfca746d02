"""Session settings for running the jobs at scale.

The jobs set no global configuration themselves; these are the settings a
cluster session should start with.  Shuffle partitions are sized from the
input so that each holds about ``partition_bytes`` before adaptive execution
coalesces small ones, and large enough partitions are split when skewed.
"""

from __future__ import annotations

import math

MB = 1024 * 1024


def recommended_settings(
    input_bytes: int, total_cores: int, partition_bytes: int = 256 * MB, broadcast_bytes: int = 64 * MB
) -> dict[str, str]:
    """Spark SQL settings for an input of ``input_bytes`` on ``total_cores`` executor cores.

    * at least three tasks per core per shuffle, and about ``partition_bytes``
      of input per shuffle partition, so partitions fit in executor memory
      without spilling heavily;
    * adaptive execution coalesces partitions that turn out small and splits
      skewed join partitions (a hot key's rows spread over several tasks);
    * a broadcast join is chosen only for a side measured at runtime under
      ``broadcast_bytes``; larger sides are shuffled.
    """
    shuffle_partitions = max(3 * total_cores, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes // 2),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
    }


def apply_settings(builder, settings: dict[str, str]):
    """Add settings to a ``SparkSession.Builder`` and return it."""
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder
