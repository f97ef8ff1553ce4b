"""Route batched lookup requests from blocks to shards, and responses back, with few shuffle rows.

Each block hash-partitions its requests and packs them into one row per shard. Shards respond in request
order, so each response is a single byte and needs no key.

Block and shard sizes are fixed, so a very large corpus has more shards than a block has requests, and each
request would need its own row. Relays avoid this: shards are grouped into regions, a block sends one row per
region, and a relay rebatches the rows from many blocks into one row per shard in its region. With ``n``
shards, the fan-out of each stage is at most ``sqrt(n)``, and a relay holds as much data as a shard. Relays
also pre-aggregate requests by key, so a hot key requested by every block reaches its shard only ``sqrt(n)`` times.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termlake.llm.arrays import (
    from_binary,
    get_key_offsets,
    assign_shards,
    get_shard_offsets,
    is_group_start,
    to_binary,
)

# Below this many requests per row, the per-row overhead costs more than shuffling the requests a second time.
MIN_QUESTIONS_PER_ROW = 6

_REPLIES = "block int, shard int, answers binary"


@dataclass(frozen=True)
class LookupSpec:
    """Request schema and handlers for one type of distributed lookup.

    Attributes:
        fields: names and NumPy dtypes of the request fields: the key fields followed by one value field.
        answer: takes one array per field, covering all requests to a shard, and returns one byte per request.
        merge: reduces the values of requests that share a key. The correct response to each request must be the
            maximum of the merged request's response and the response computed from that group of requests alone.
    """

    fields: dict[str, type]
    answer: Callable[..., np.ndarray]
    merge: np.ufunc

    @property
    def schema(self) -> str:
        return ", ".join(
            ["block int", "shard int", *(f"{name} binary" for name in self.fields)]
        )

    def pack(
        self,
        sender_id: int,
        values: Sequence[np.ndarray],
        shards: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.Table:
        """Serialize requests into one row per shard, sliced by ``offsets``."""
        packed = [
            to_binary(value.astype(dtype), offsets)
            for value, dtype in zip(values, self.fields.values())
        ]
        return pa.table(
            [np.full(len(shards), sender_id, np.int32), shards, *packed],
            ["block", "shard", *self.fields],
        )

    def unpack(self, rows: pa.Table) -> tuple[Sequence[np.ndarray], np.ndarray]:
        """Deserialize request rows into one array per field, plus each row's offset in those arrays."""
        values, offsets = zip(
            *(from_binary(rows[name], dtype) for name, dtype in self.fields.items())
        )
        return values, offsets[0]

    def replies(self, requests: DataFrame) -> DataFrame:
        """Evaluate requests by shard and return one row of ``answers`` per request row."""

        def process_shard(shard_requests: pa.Table) -> pa.Table:
            values, offsets = self.unpack(shard_requests)
            packed = to_binary(self.answer(*values).astype(np.uint8), offsets)
            return shard_requests.select(["block", "shard"]).append_column(
                "answers", packed
            )

        return requests.groupBy("shard").applyInArrow(process_shard, _REPLIES)


def answers(responses: pa.Table, request_count: int) -> np.ndarray:
    """Unpack a sender's responses from one lookup, in request order."""
    results = from_binary(responses.sort_by("shard")["answers"])[0]
    if len(results) != request_count:
        raise RuntimeError(
            "the documents changed while they were processed; write them to a table first"
        )
    return results


@dataclass(frozen=True)
class DirectRouter:
    """Routes requests directly from blocks to shards."""

    poll: LookupSpec
    shard_count: int

    @property
    def schema(self) -> str:
        return self.poll.schema

    def send(self, block: int, hashes: np.ndarray, *values: np.ndarray) -> pa.Table:
        return self.poll.pack(
            block, values, *get_shard_offsets(hashes, self.shard_count)
        )

    def replies(self, requests: DataFrame) -> DataFrame:
        return self.poll.replies(requests)


class _RelayBuffer:
    """One relay's requests, sorted by target and key so that results do not depend on arrival order."""

    def __init__(self, spec: LookupSpec, requests: pa.Table):
        (*keys, values), self.offsets = spec.unpack(requests)
        targets = from_binary(requests["target"], np.uint16)[0]
        self.order = np.lexsort([*keys, targets])
        self.targets, *self.keys, self.values = (
            column[self.order] for column in (targets, *keys, values)
        )
        self.is_first = is_group_start(self.targets, *self.keys)


@dataclass(frozen=True)
class RelayRouter:
    """Routes requests through relays, using ``width`` regions of ``width`` shards and ``width`` relays each.

    A relay acts as a shard to blocks and as a block to shards. Each request sent to a relay carries a
    ``target``, the index of its destination shard within the region.
    """

    poll: LookupSpec
    width: int

    @property
    def schema(self) -> str:
        return f"{self.poll.schema}, target binary"

    def send(self, block: int, hashes: np.ndarray, *values: np.ndarray) -> pa.Table:
        regions, targets = np.divmod(assign_shards(hashes, self.width**2), self.width)
        relays, offsets = get_key_offsets(regions * self.width + block % self.width)
        packed = self.poll.pack(block, values, relays, offsets)
        return packed.append_column(
            "target", to_binary(targets.astype(np.uint16), offsets)
        )

    @property
    def _onward(self) -> LookupSpec:
        """The spec for relay-to-shard requests, with the value widened to int64 so merged values do not overflow."""
        return replace(
            self.poll, fields=self.poll.fields | {[*self.poll.fields][-1]: np.int64}
        )

    def pass_on(self, requests: pa.Table) -> pa.Table:
        """Merge a relay's requests by key and pack them into one row per shard."""
        relay = requests["shard"][0].as_py()
        buffer = _RelayBuffer(self.poll, requests)
        group_starts = np.flatnonzero(buffer.is_first)
        merged = self.poll.merge.reduceat(buffer.values.astype(np.int64), group_starts)
        shards = (
            relay - relay % self.width + buffer.targets[group_starts].astype(np.int32)
        )
        return self._onward.pack(
            relay,
            [*(key[group_starts] for key in buffer.keys), merged],
            *get_key_offsets(shards),
        )

    def pass_back(self, requests: pa.Table, responses: pa.Table) -> pa.Table:
        """Build responses to a relay's original requests from the shards' responses to the merged ones."""
        buffer = _RelayBuffer(self.poll, requests)
        group_ids = np.cumsum(buffer.is_first) - 1
        local_results = self.poll.answer(
            *(group_ids.astype(key.dtype) for key in buffer.keys), buffer.values
        )
        results = np.empty(len(group_ids), np.uint8)
        results[buffer.order] = np.maximum(
            answers(responses, group_ids[-1] + 1)[group_ids], local_results
        )
        return requests.select(["block", "shard"]).append_column(
            "answers", to_binary(results, buffer.offsets)
        )

    def replies(self, requests: DataFrame) -> DataFrame:
        by_relay = requests.groupBy("shard")
        # Wrap the methods in lambdas: Spark would count ``self`` as a parameter and also pass the grouping key.
        shard_responses = self._onward.replies(
            by_relay.applyInArrow(lambda rows: self.pass_on(rows), self._onward.schema)
        )
        cogrouped = by_relay.cogroup(shard_responses.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, responses: self.pass_back(rows, responses), _REPLIES
        )


def route(
    spec: LookupSpec, shard_count: int, requests_per_block: float
) -> DirectRouter | RelayRouter:
    """Choose the cheaper router for at least ``shard_count`` shards. Both send equal hashes to the same shard."""
    if requests_per_block >= shard_count * MIN_QUESTIONS_PER_ROW:
        return DirectRouter(spec, shard_count)
    return RelayRouter(spec, ceil(sqrt(shard_count)))


# Frequencies are encoded as log-scale magnitudes: 0 for a single occurrence, plus this many steps per doubling.
STEPS_PER_DOUBLING = 6


def _compute_magnitudes(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    packed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = packed_keys.astype(np.uint32)
    group_ids = np.cumsum(is_group_start(packed_keys >> 32)) - 1
    magnitudes = np.empty(len(keys), np.uint8)
    magnitudes[order] = np.minimum(
        np.ceil(STEPS_PER_DOUBLING * np.log2(np.bincount(group_ids, counts[order]))),
        255,
    )[group_ids]
    return magnitudes


# Fingerprints are truncated to 32 bits within a shard. Rare collisions can overcount but never undercount.
FREQUENCY = LookupSpec(
    {"key": np.uint32, "count": np.uint16}, _compute_magnitudes, np.add
)


def build_frequency_requests(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the requests that look up the corpus frequency of a block's 64-bit fingerprints."""
    distinct, counts = np.unique(fingerprints, return_counts=True)
    return distinct, distinct, np.minimum(counts, np.iinfo(np.uint16).max)


def resolve_frequency_magnitudes(
    fingerprints: np.ndarray, responses: pa.Table
) -> np.ndarray:
    """Return the frequency magnitude of each fingerprint passed to ``build_frequency_requests``."""
    distinct, inverse = np.unique(fingerprints, return_inverse=True)
    return answers(responses, len(distinct))[inverse]
