"""Skew-resistant joins of a large DataFrame to a lookup table with one row per join key."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

from ratecast.session import get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.ratecast.broadcastLimitBytes"
BROADCAST_LIMIT_BYTES = 64 * 2**20
# Maximum number of hot keys to salt. Any key beyond these holds at most about 1 / HOT_KEYS of the rows.
HOT_KEYS = 5_000
# Fraction of rows sampled to detect hot keys, and the minimum sample count for a key to qualify.
SAMPLE_SHARE = 0.01
LEAST_SIGHTINGS = 3
# A lookup row is replicated once per salt, so at most about once for every ten input rows with its key.
SALTS_PER_SIGHTING = 10


def estimated_size_agg() -> Column:
    """Return an aggregate that conservatively estimates a DataFrame's size as its length in JSON bytes."""
    return expr("coalesce(sum(octet_length(to_json(struct(*)))), 0)")


def estimate_table_bytes(table: DataFrame) -> int:
    """Estimate a DataFrame's size with ``estimated_size_agg``. The result is 0 only if it is empty."""
    return table.agg(estimated_size_agg()).first()[0]


def can_broadcast(spark: SparkSession, table_bytes: int) -> bool:
    """Return whether a size from ``estimate_table_bytes`` is within the session's broadcast limit."""
    return table_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT_BYTES))
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` (``inner``, ``left`` or ``left_semi``) while avoiding skew from hot keys.

    A table within the session's broadcast limit is broadcast, and a larger one uses ``salted_join``. Unless
    ``table_bytes`` is given, estimating it triggers a job, so the table should be materialized or cheap to compute.
    """
    if table_bytes is None:
        table_bytes = estimate_table_bytes(table)
    if can_broadcast(rows.sparkSession, table_bytes):
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join in a single shuffle, salting hot keys to spread their rows across many tasks.

    Hot keys are detected from a sample of the join keys. The sample affects only performance: a key
    it misses is still joined correctly. Salts derive from the input partition ID, so a retried task
    assigns the same salts.
    """
    num_salts = _salt_count(rows, keys)
    salted_rows = rows.withColumn("salt", spark_partition_id() % num_salts)
    replicated_table = table.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_table.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def _salt_count(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salts per key. Hot key hashes are bucketed by power-of-two frequency; other keys get 1."""
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    sample_counts = (
        rows.select(*keys)
        .sample(fraction=SAMPLE_SHARE, seed=1)
        .groupBy(expr(key_hash))
        .count()
    )
    hot_key_counts = (
        sample_counts.filter(col("count") >= LEAST_SIGHTINGS)
        .orderBy(desc("count"))
        .take(HOT_KEYS)
    )
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    keys_by_salt_count = defaultdict(list)
    for hot_key, count in hot_key_counts:
        keys_by_salt_count[
            min(SALTS_PER_SIGHTING << (count.bit_length() - 1), num_partitions)
        ].append(f"{hot_key}L")
    cases = [
        f"WHEN {key_hash} IN ({', '.join(hot_keys)}) THEN {num_salts}"
        for num_salts, hot_keys in keys_by_salt_count.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1")
