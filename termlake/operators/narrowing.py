"""Strategies for filtering a large table by key without shuffling the non-matching rows.

Small key sets are pushed down to Parquet as predicates. Larger ones are broadcast as hashes. For key sets too
large to broadcast, Spark builds a runtime Bloom filter and applies it in the scan. That only works for columns
read from a file, so intermediate results are instead joined with a Bloom filter stored as a table.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.session import rebind_to_session, new_session_with_settings
from termlake.workspace import (
    MAX_BROADCAST_ROWS,
    ScratchStorage,
    materialize,
    save_scratch,
)

BLOOM_BITS_PER_KEY = 16

# 64 MB. Beyond 50 million keys the false positive rate rises, which only affects performance.
MAX_BLOOM_BITS = 1 << 29

# Maximum rows (one 64-bit word each) in a Bloom filter table. Beyond 10 million keys its false positive rate rises.
MAX_SIEVE_WORDS = 1 << 20

_BITS_SET_PER_KEY = 4

# A longer IN list is only checked against Parquet statistics as a min/max range.
_VALUES_PER_LIST = 10


def isin_with_pushdown(column: str, values: Iterable) -> Column:
    """Build an ``isin`` predicate that can skip row groups even if the values span a wide range."""
    predicates = (
        F.col(column).isin(*chunk)
        for chunk in batched(sorted(set(values) - {None}), _VALUES_PER_LIST)
    )
    return reduce(lambda acc, predicate: acc | predicate, predicates, F.lit(False))


def filter_by_broadcast(
    rows: DataFrame, key_hash: Column, hashes: DataFrame
) -> DataFrame:
    """Return the rows whose ``key_hash`` is in ``hashes``, a single column that must be small enough to broadcast."""
    return rows.join(
        F.broadcast(hashes.toDF("wanted_hash")),
        key_hash == F.col("wanted_hash"),
        "left_semi",
    )


def sieve(
    rows: DataFrame, keys: DataFrame, at_most: int, how: str = "left_semi"
) -> DataFrame:
    """Filter ``rows`` with a broadcast Bloom filter over all columns of ``keys``. False positives are possible.

    ``at_most`` is an upper bound on the key count, used to size the filter. ``rows`` is neither shuffled nor
    written, and rows with the same key are kept or dropped together. ``how='left_anti'`` returns the complement.
    """
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    num_words = min(BLOOM_BITS_PER_KEY * at_most // 64 + 1, MAX_SIEVE_WORDS)
    word_index = (
        f"shiftrightunsigned({key_hash}, {6 * _BITS_SET_PER_KEY}) % {num_words}"
    )
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(_BITS_SET_PER_KEY)
    )
    bloom_filter = keys.groupBy(F.expr(f"{word_index} AS sieve_word")).agg(
        F.expr(f"bit_or({mask}) AS sieve_bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = sieve_word AND (({mask}) & ~sieve_bits) = 0"),
        how,
    )


def save_distinct_keys(batch: DataFrame, *columns: str) -> ScratchStorage:
    """Save the distinct non-null values across ``columns`` as ``key``, for ``filter_by_runtime_filter``."""
    keys = batch.select(F.explode(F.array(*columns)).alias("key")).dropna().distinct()
    return save_scratch(keys, lowest="min(key)", highest="max(key)")


def filter_by_runtime_filter(
    rows: DataFrame, column: str, keys: ScratchStorage
) -> DataFrame:
    """Return exactly the rows whose ``column`` is in ``keys``, for a key set of any size.

    A runtime Bloom filter drops most non-matching rows before the shuffle. The result is bound to a session
    configured to size the filter for these keys, so materialize it before any further joins.
    """
    settings = {
        "bloomFilter.enabled": "true",
        "bloomFilter.creationSideThreshold": "1p",
        "bloomFilter.applicationSideScanSizeThreshold": 0,
        **dict.fromkeys(
            ("bloomFilter.expectedNumItems", "bloomFilter.maxNumItems"), keys.count + 1
        ),
        **dict.fromkeys(
            ("bloomFilter.numBits", "bloomFilter.maxNumBits"),
            min(BLOOM_BITS_PER_KEY * (keys.count + 1), MAX_BLOOM_BITS),
        ),
    }
    session = new_session_with_settings(
        rows.sparkSession,
        {
            f"spark.sql.optimizer.runtime.{name}": value
            for name, value in settings.items()
        }
        | {"spark.sql.autoBroadcastJoinThreshold": -1},
    )
    # Spark only injects a runtime filter on the left side if the right side has a predicate, so add a no-op range.
    in_range = F.col("key").between(keys.figures["lowest"], keys.figures["highest"])
    return (
        rebind_to_session(session, rows)
        .join(keys.rows.filter(in_range).toDF(column), column)
        .select(*rows.columns)
    )


def materialize_candidate_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Materialize a superset of the rows that match ``keys`` on all its columns, for a key set of any size."""
    key_hash = F.xxhash64(*keys.columns)
    hashes = save_distinct_keys(keys.select(key_hash.alias("key_hash")), "key_hash")
    if hashes.count <= MAX_BROADCAST_ROWS:
        candidates = filter_by_broadcast(rows, key_hash, hashes.rows)
    else:
        candidates = filter_by_runtime_filter(
            rows.withColumn("key_hash", key_hash), "key_hash", hashes
        ).drop("key_hash")
    materialized = materialize(candidates, rows.sparkSession)
    hashes.discard()
    return materialized
