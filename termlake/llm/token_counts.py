"""Count tokens using a cache keyed by content digest, so a tokenizer never encodes the same content twice.

Digests of the normalised texts are joined to the cached counts. Each distinct cache miss is encoded once,
and its count is appended to the cache. With a warm cache, no text is shuffled or sent to Python workers.
"""

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake.llm.encoding import ID_BYTES, Encoder, split_batches
from termlake.llm.frames import (
    limit_arrow_batch_size,
    restored,
    document_key,
    settle,
    share,
    alias_passthrough_columns,
    normalize_whitespace,
    text_bytes,
)
from termlake.operators.skew import lookup
from termlake.sources.files import Folder


class TokenCountCache:
    """Parquet-backed cache of token counts, keyed by ``tokenizer_digest`` and ``content_digest``.

    Each append writes to its own subdirectory, so concurrent jobs can share a cache, and a failed job
    at worst leaves a subset of its counts. Entries are never evicted.
    """

    SCHEMA = "tokenizer_digest string, content_digest binary, n_tokens bigint"

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self.folder.make()

    def read(self, tokenizer_digest: str) -> DataFrame:
        """Return a tokenizer's cached counts, deduplicated in case multiple jobs appended the same entry."""
        reader = self.folder.spark.read.schema(self.SCHEMA).option(
            "recursiveFileLookup", True
        )
        counts_df = reader.parquet(self.folder.path).filter(
            F.col("tokenizer_digest") == tokenizer_digest
        )
        return counts_df.groupBy("content_digest").agg(
            F.min("n_tokens").alias("n_tokens")
        )

    def append(self, tokenizer_digest: str, counts: DataFrame) -> None:
        entries_df = counts.select(
            F.lit(tokenizer_digest).alias("tokenizer_digest"),
            "content_digest",
            "n_tokens",
        )
        entries_df.write.parquet(self.folder / uuid4().hex)


def _normalise_text(encoder: Encoder) -> Column:
    """Return the text as bytes, normalising whitespace if that cannot affect this tokenizer's count."""
    return (
        normalize_whitespace().cast("binary")
        if encoder.squeezes_spaces
        else text_bytes()
    )


def _compute_token_counts(contents_df: DataFrame, encoder: Encoder) -> DataFrame:
    limit_arrow_batch_size(contents_df.sparkSession)
    broadcast_encoder = share(contents_df.sparkSession, encoder)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "content"):
            # Rows with the same ID and text arrive together, so deduplicate them before encoding.
            digests = batch["content_digest"].unique()
            token_ids = broadcast_encoder.value.encode(
                batch["content"].take(pc.index_in(digests, batch["content_digest"]))
            )
            counts = pc.binary_length(token_ids).to_numpy().astype(np.int64) // ID_BYTES
            yield pa.record_batch({"content_digest": digests, "n_tokens": counts})

    return contents_df.mapInArrow(
        count_partition_tokens, "content_digest binary, n_tokens bigint"
    ).distinct()


def count_tokens(
    docs_df: DataFrame, encoder: Encoder, cache: TokenCountCache
) -> DataFrame:
    """Return all rows with ``text`` replaced by the full text's ``n_bytes`` and ``n_tokens``.

    The cache is updated eagerly. Null text is treated as empty. Duplicate rows and identical texts share
    one cache entry regardless of ID, including null IDs. Empty input produces empty output.
    """
    keyed_df = alias_passthrough_columns(docs_df, "doc_id", "text").select(
        "*", document_key()
    )
    content = _normalise_text(encoder)
    digest = F.unhex(F.sha2(content, 256)).alias("content_digest")
    hashed_df = settle(
        keyed_df.select(
            "*", digest, F.length(text_bytes()).cast("long").alias("n_bytes")
        ).drop("text")
    ).rows

    distinct_df = hashed_df.groupBy("content_digest").agg(
        F.min("identity").alias("identity")
    )
    cache_misses = settle(
        distinct_df.join(cache.read(encoder.version), "content_digest", "left_anti")
    )
    if cache_misses.count:
        uncached_df = lookup(keyed_df, cache_misses.rows, "identity").select(
            "content_digest", content.alias("content")
        )
        cache.append(encoder.version, _compute_token_counts(uncached_df, encoder))
    cache_misses.discard()
    return restored(
        lookup(hashed_df, cache.read(encoder.version), "content_digest"),
        docs_df,
        "n_bytes",
        "n_tokens",
    )
