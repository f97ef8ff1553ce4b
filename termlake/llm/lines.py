"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices.

Most lines are unique, and two Bloom filters exclude them from the expensive steps:

1. Eight-byte line hashes are added to a once-seen filter; those already present are added to a twice-seen
   filter. The filters are sharded by hash so that they scale with the corpus.
2. Lines that match the twice-seen filter are candidates. Only candidates are shuffled, and they are counted
   by their actual text, so false positives never affect the result.
3. Documents with candidates are joined to the line numbers to drop. The rest pass through unchanged.

In the second step, small filters are broadcast, while large ones are probed by shuffling the hashes again.
Either way, documents without candidates are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from math import ceil
from typing import Literal
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from termlake.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    get_shard_offsets,
    sum_by_row,
    to_binary,
)
from termlake.llm.bloom import BloomFilter
from termlake.llm.frames import (
    limit_arrow_batch_size,
    restored,
    document_key,
    settle,
    share,
    alias_passthrough_columns,
    text_bytes,
)
from termlake.operators.skew import lookup
from termlake.session import rebind_to_session, new_session_with_settings
from termlake.workspace import allocate_temporary_folder

LINES_PER_SHARD = 500_000

# Above this total size, the twice-seen filters are probed with a shuffle join instead of being broadcast.
MAX_BROADCAST_BYTES = 64 << 20

# Spark's limit on the number of buckets per table.
_MAX_BUCKETS = 100_000

_SUSPECTS = pa.list_(pa.struct({"key": pa.binary(), "numbers": pa.list_(pa.int32())}))

_LINE_COUNT = r"bigint(coalesce(octet_length(text) - octet_length(replace(text, '\n', '')), 0) + 1)"


def _normalize_line(line: bytes) -> bytes:
    """Strip and lowercase a line. On bytes, this affects only ASCII whitespace and the letters A to Z."""
    return line.strip().lower()


def _hash_lines(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashes, line numbers and per-text offsets for lines whose normalized length is at least ``min_length``."""
    hashes, line_numbers, offsets = [], [], [0]
    for text in texts:
        for line_number, key in enumerate(
            map(_normalize_line, text.as_py().split(b"\n"))
        ):
            if (
                len(key) >= 4 * min_length
                or len(key.decode(errors="replace")) >= min_length
            ):
                hashes.append(xxh3_64_intdigest(key))
                line_numbers.append(line_number)
        offsets.append(len(hashes))
    return (
        np.array(hashes, np.uint64),
        np.array(line_numbers, np.int32),
        np.array(offsets),
    )


def _collect_candidate_lines(texts: pa.Array, suspected: pa.Array) -> pa.Array:
    """For each text, group the line numbers in ``suspected`` by normalized line."""
    candidates = []
    for text, line_numbers in zip(texts, suspected.to_pylist()):
        lines = text.as_py().split(b"\n") if line_numbers else []
        numbers_by_key = defaultdict(list)
        for line_number in line_numbers or []:
            numbers_by_key[_normalize_line(lines[line_number])].append(line_number)
        candidates.append(list(numbers_by_key.items()))
    return pa.array(candidates, _SUSPECTS)


def _partition_hashes(
    batches: Iterator[pa.RecordBatch], min_length: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition line hashes by shard, emitting each hash at most twice per batch regardless of its frequency."""
    for batch in batches:
        unique_hashes, counts = np.unique(
            _hash_lines(batch[0], min_length)[0], return_counts=True
        )
        hashes = np.repeat(unique_hashes, np.minimum(counts, 2))
        shard_ids, offsets = get_shard_offsets(hashes, shards)
        yield pa.record_batch(
            {"shard": shard_ids, "hashes": to_binary(hashes, offsets)}
        )


def _twice_seen(hashes: DataFrame, lines_per_shard: int) -> DataFrame:
    """Build a Bloom filter per ``shard`` of the hashes seen at least twice, serialized in ``words``."""

    def build_filter(
        shard: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_once = BloomFilter.with_capacity(lines_per_shard)
        seen_twice = BloomFilter.with_capacity(lines_per_shard)
        for batch in batches:
            unique_hashes, counts = np.unique(
                from_binary(batch["hashes"], np.uint64)[0], return_counts=True
            )
            seen_twice.add(
                unique_hashes[seen_once.may_hold(unique_hashes) | (counts > 1)]
            )
            seen_once.add(unique_hashes)
        seen_twice.shrink()
        yield pa.record_batch(
            {"shard": pa.array(shard), "words": [seen_twice.words.tobytes()]}
        )

    return hashes.groupBy("shard").applyInArrow(build_filter, "shard int, words binary")


def _probe_by_broadcast(
    docs: DataFrame, filters: DataFrame, min_length: int, shards: int
) -> DataFrame:
    """Broadcast the Bloom filters and add each document's candidate lines as ``suspects``."""
    filters_by_shard = {
        shard: BloomFilter(np.frombuffer(words, np.uint64))
        for shard, words in filters.collect()
    }
    broadcast_filters = share(docs.sparkSession, filters_by_shard)

    @F.arrow_udf(from_arrow_type(_SUSPECTS))
    def find_candidates(texts: pa.Array) -> pa.Array:
        hashes, line_numbers, offsets = _hash_lines(texts, min_length)
        order = np.argsort(hashes)
        is_candidate = np.zeros(len(hashes), bool)
        shard_ids, shard_offsets = get_shard_offsets(hashes[order], shards)
        for shard, (start, end) in zip(shard_ids, pairwise(shard_offsets)):
            is_candidate[order[start:end]] = broadcast_filters.value[shard].may_hold(
                hashes[order[start:end]]
            )
        candidate_offsets = lengths_to_offsets(sum_by_row(is_candidate, offsets))
        return _collect_candidate_lines(
            texts,
            pa.ListArray.from_arrays(candidate_offsets, line_numbers[is_candidate]),
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return docs.withColumn(
        "suspects", find_candidates.asNondeterministic()(text_bytes())
    )


@contextmanager
def _bucket_by_input_partition(rows: DataFrame, buckets: int) -> Iterator[DataFrame]:
    """Yield a temporary copy of ``rows`` bucketed by input partition id (``home``), written without a shuffle.

    Joins and aggregations whose keys include that column do not shuffle the copy.
    """
    session = new_session_with_settings(
        rows.sparkSession, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )
    folder = allocate_temporary_folder(session)
    table_name = f"default.termlake_{uuid4().hex}"
    writer = rows.withColumn("home", F.spark_partition_id()).write.bucketBy(
        buckets, "home"
    )
    try:
        writer.saveAsTable(table_name, "parquet", path=folder.path)
        yield session.table(table_name)
    finally:
        session.sql(f"DROP TABLE IF EXISTS {table_name}")
        folder.remove()


def _partition_probes(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct hashes of each input partition (``home``) in a batch, packed into one row per shard."""
    for batch in batches:
        for partition_id in batch["home"].unique():
            partition_hashes = batch["line_hash"].filter(
                pc.equal(batch["home"], partition_id)
            )
            hashes = np.sort(
                partition_hashes.flatten().unique().to_numpy().view(np.uint64)
            )
            shard_ids, offsets = get_shard_offsets(hashes, shards)
            packed = to_binary(hashes, offsets)
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "hashes": packed,
                    "home": pa.repeat(partition_id, len(shard_ids)),
                }
            )


def _probe_by_join(
    docs: DataFrame, filters: DataFrame, min_length: int, shards: int
) -> DataFrame:
    """Like ``_probe_by_broadcast``, but cogroup packed hashes with the filters and shuffle only the matches back."""

    def probe_shard(shard_probes: pa.Table, shard_filter: pa.Table) -> pa.Table:
        hashes, offsets = from_binary(shard_probes["hashes"], np.uint64)
        is_candidate = BloomFilter(
            from_binary(shard_filter["words"], np.uint64)[0]
        ).may_hold(hashes)
        partition_ids = np.repeat(shard_probes["home"].to_numpy(), np.diff(offsets))
        return pa.table(
            {
                "home": partition_ids[is_candidate],
                "line_hash": hashes[is_candidate].view(np.int64),
            }
        )

    @F.arrow_udf("array<struct<line_hash: bigint, number: int>>")
    def compute_line_hashes(texts: pa.Array) -> pa.Array:
        hashes, line_numbers, offsets = _hash_lines(texts, min_length)
        pairs = pa.StructArray.from_arrays(
            [hashes.view(np.int64), line_numbers], ["line_hash", "number"]
        )
        return pa.ListArray.from_arrays(offsets, pairs)

    buckets = min(
        4 * max(shards, docs.sparkSession.sparkContext.defaultParallelism), _MAX_BUCKETS
    )
    with _bucket_by_input_partition(
        docs.withColumn("lines", compute_line_hashes(text_bytes())), buckets
    ) as bucketed:
        shard_hashes = partial(_partition_probes, shards=shards)
        probes = bucketed.select("home", "lines.line_hash").mapInArrow(
            shard_hashes, "shard int, hashes binary, home int"
        )
        cogrouped = probes.groupBy("shard").cogroup(filters.groupBy("shard"))
        candidate_hashes = cogrouped.applyInArrow(
            probe_shard, "home int, line_hash bigint"
        ).repartition(buckets, "home")
        candidate_lines = (
            bucketed.select("home", "identity", F.inline("lines"))
            .join(candidate_hashes.hint("merge"), ["home", "line_hash"], "left_semi")
            .groupBy("home", "identity")
            .agg(F.collect_set("number").alias("suspects"))
        )
        candidates_col = F.arrow_udf(
            _collect_candidate_lines, from_arrow_type(_SUSPECTS)
        )(text_bytes(), "suspects").alias("suspects")
        probed = bucketed.join(
            candidate_lines.hint("merge"), ["home", "identity"], "left"
        ).select(*docs.columns, candidates_col)
        return rebind_to_session(docs.sparkSession, settle(probed).rows)


def _find_lines_to_drop(
    suspected: DataFrame, min_documents: int, keep: str
) -> DataFrame:
    """Return the line numbers to remove (``dropped``) for each affected document."""
    candidate_lines = settle(suspected.select("identity", F.inline("suspects"))).rows
    select_doc_id = {"first": F.min, "last": F.max}[keep]
    frequent_lines = (
        candidate_lines.groupBy("key")
        .agg(
            F.count("*").alias("documents"),
            select_doc_id("identity.doc_id").alias("keeper"),
        )
        .where(F.col("documents") >= min_documents)
    )
    return (
        lookup(candidate_lines, frequent_lines, "key")
        .where("NOT identity.doc_id <=> keeper")
        .select("identity", F.explode("numbers").alias("number"))
        .groupBy("identity")
        .agg(F.collect_set("number").alias("dropped"))
    )


def _remove_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    def filter_lines(text: bytes, excluded: set[int]) -> bytes:
        return b"\n".join(
            line
            for line_number, line in enumerate(text.split(b"\n"))
            if line_number not in excluded
        )

    return pa.array(
        [
            filter_lines(text.as_py(), set(to_drop.as_py()))
            for text, to_drop in zip(texts, dropped)
        ],
        pa.binary(),
    )


def dedup_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Drop widely shared lines from ``text``, and add ``n_lines`` (before dropping) and ``n_dropped``.

    Text is split on line feeds. A line's deduplication key is the line with surrounding ASCII whitespace
    stripped and A to Z lowercased. If a key has at least ``min_length`` code points and occurs in at least
    ``min_documents`` rows, its lines are kept only for the smallest (``first``) or largest (``last``)
    ``doc_id`` that contains it.

    Every row is returned, even if all its lines are dropped. Null and empty texts count as one empty line and are
    unchanged. Duplicate rows count as separate documents, and all rows with the selected id keep their lines.
    A null id is selected only if every row containing the key has a null id. Each text is split in full by a
    single task, which needs a few times its size in memory. Empty input produces empty output.
    """
    if min_documents < 2 or min_length < 1 or keep not in ("first", "last"):
        raise ValueError(
            "min_documents must be at least 2, min_length at least 1, and keep 'first' or 'last'"
        )
    limit_arrow_batch_size(docs.sparkSession)
    keyed_docs = alias_passthrough_columns(docs, "doc_id", "text").select(
        "*", document_key(), F.expr(_LINE_COUNT).alias("n_lines")
    )
    line_count = keyed_docs.agg(F.sum("n_lines")).first()[0] or 1
    shards = ceil(line_count / LINES_PER_SHARD)
    shard_hashes = partial(_partition_hashes, min_length=min_length, shards=shards)
    hashes = keyed_docs.select(text_bytes()).mapInArrow(
        shard_hashes, "shard int, hashes binary"
    )
    filters = settle(
        _twice_seen(hashes, line_count // shards),
        size="coalesce(sum(length(words)), 0)",
    )
    if filters.figures["size"] <= MAX_BROADCAST_BYTES:
        probed = _probe_by_broadcast(keyed_docs, filters.rows, min_length, shards)
    else:
        probed = _probe_by_join(keyed_docs, filters.rows, min_length, shards)
    filters.discard()

    candidate_docs = probed.where("size(suspects) > 0")
    deduplicated = (
        lookup(
            candidate_docs,
            settle(_find_lines_to_drop(candidate_docs, min_documents, keep)).rows,
            "identity",
            "left",
        )
        .withColumn("dropped", F.coalesce("dropped", F.array()))
        .withColumn(
            "text",
            F.arrow_udf(_remove_lines, "binary")(text_bytes(), "dropped").cast(
                "string"
            ),
        )
        .withColumn("n_dropped", F.size("dropped").cast("long"))
    )
    unchanged = probed.where("size(suspects) = 0").withColumn(
        "n_dropped", F.lit(0).cast("long")
    )
    return restored(
        unchanged.unionByName(deduplicated.drop("dropped")),
        docs,
        "n_lines",
        "n_dropped",
    )
