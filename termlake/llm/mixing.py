"""Mix sources to target weights by upsampling or downsampling their documents.

Uses only built-in Spark expressions. The documents are read twice, once to compute source sizes and
once to sample, and are not shuffled unless there are very many sources.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.functions.literals import create_literal_df
from termlake.llm.frames import broadcast_if_small, restored, alias_passthrough_columns
from termlake.operators.skew import lookup, number_rows_within_group
from termlake.workspace import materialize, save_scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0))


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [
            {"named": source, "weight": weight} for source, weight in weights.items()
        ]
        weights_df = create_literal_df(
            sources.sparkSession, rows, "named string, weight double"
        )
        return sources.join(weights_df, F.expr("source <=> named"), "left").fillna(
            0, "weight"
        )
    keyed_sources = materialize(sources).selectExpr(
        "*", "0 AS corpus", "source IS NULL AS unnamed"
    )
    weight_index = (F.col("position") % len(weights)).cast("int")
    return number_rows_within_group(
        keyed_sources, "corpus", ["unnamed", "source"]
    ).withColumn("weight", F.lit([float(weight) for weight in weights])[weight_index])


def _solve_target_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the scale at which ``least(scale * weight, ceiling)`` sums to the budget, if the ceilings allow it.

    Uses water-filling: each pass caps the sources at their ceiling and redistributes the remaining budget.
    """
    scale, prev_capped_count = 0.0, -1
    while True:
        is_capped = F.col("ceiling") <= scale * F.col("weight")
        capped_count, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("ceiling"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return scale
        scale = (budget - (capped_size or 0)) / uncapped_weight
        prev_capped_count = capped_count


def allocate_copies(
    docs: DataFrame,
    weights: Weights,
    size: Column | None = None,
    total_share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A source's sampling ``rate`` is ``target / source_size``. Each of its documents gets ``floor(rate)``
    copies, plus one more with probability equal to the fractional part. Sampling uses a hash of the
    seed, id and text, so results are deterministic regardless of partitioning.

    Args:
        docs: rows with ``doc_id``, ``text`` and ``source``.
        weights: a mapping of source to weight, where unlisted sources get 0; or a list of weights
            assigned round-robin to the sources in code point order, nulls last.
        size: a document's token count, by default its word count. Null and negative sizes count as 0.
        total_share: the size of the mix, as a fraction of the total input size.
        max_rate: the maximum sampling rate per source. Any excess is redistributed to the other
            sources by weight; if all are capped, the mix is smaller than requested.

    Returns:
        Every input row with ``size``, ``source_size``, ``target``, ``rate`` and ``copies``.

    Null is treated as a regular source. Null and empty texts have size 0 and are sampled normally, but a
    source of size 0 has rate 0. Duplicate rows are all counted and get the same random draw. Empty input
    produces empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_rate) < 0:
        raise ValueError(
            "give at least one weight; weights, total_share and max_rate must not be negative"
        )
    size = F.greatest(word_count() if size is None else size, F.lit(0)).cast("long")
    sized_docs = docs.select("*", size).toDF(
        *alias_passthrough_columns(docs, "doc_id", "text", "source").columns, "size"
    )

    # Wrap the source in an array for a null-safe join key: arrays containing null compare equal.
    source_key = F.array("source").alias("source_key")
    weighted = _assign_weights(
        sized_docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    sources = save_scratch(
        weighted.select(
            source_key,
            "source_size",
            "weight",
            (F.col("source_size") * float(max_rate)).alias("ceiling"),
        ),
        total="coalesce(sum(source_size), 0)",
    )
    scale = _solve_target_per_weight(
        sources.rows, total_share * sources.figures["total"]
    )

    uniform_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 11
    ) / float(2**53)
    allocations = (
        lookup(
            sized_docs.select("*", source_key),
            broadcast_if_small(sources),
            "source_key",
        )
        .withColumn("target", F.least(scale * F.col("weight"), "ceiling"))
        .withColumn("rate", F.expr("coalesce(try_divide(target, source_size), 0D)"))
        .withColumn(
            "copies", F.floor("rate") + (uniform_hash < F.col("rate") % 1).cast("long")
        )
    )
    return restored(
        allocations, docs, "size", "source_size", "target", "rate", "copies"
    )


def explode_copies(allocations: DataFrame) -> DataFrame:
    """Repeat each row from ``allocate_copies`` ``copies`` times, adding a zero-based ``copy`` index."""
    copy_index = F.explode(F.expr("sequence(0, copies - 1)")).alias("copy")
    return allocations.drop("copy").filter("copies > 0").select("*", copy_index)
