"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet``,
and processes the full output of the previous stage. Every stage except the last preserves the input columns,
including any extra columns, regardless of their names.

The first stage drops documents whose text is null, empty or has no letters. If no document has a ``lang`` to train
on, it drops all of them and logs a warning. The second stage drops documents that contain only shared lines.
Duplicate rows pass through until the third stage deduplicates them. A null ``source`` is mixed like any other source,
and each copy of an upsampled document is packed under the same id. Null ids are preserved, long texts are not
truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake.llm import language, lines, mixing, packing, queries
from termlake.llm.encoding import named_encoder
from termlake.llm.frames import restored, settle, alias_passthrough_columns
from termlake.llm.jaccard import JaccardJoin
from termlake.session import build_session
from termlake.workspace import scratch_scope

log = logging.getLogger(__name__)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents without a confident language prediction, and fill null ``lang`` values with the prediction."""
    model = language.fit_language_model(docs.filter(~queries.is_held_out()))
    if not model.dictionaries:
        log.warning(
            "no document has both a text and a lang to learn from, so all are rejected"
        )
    predictions = language.identify_languages(
        alias_passthrough_columns(docs, "text", "lang"), model
    )
    return restored(
        predictions.filter("NOT rejected").withColumn(
            "lang", F.coalesce("lang", "lang_pred")
        ),
        docs,
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many documents, keeping each in one document, and recompute ``n_chars``.

    Documents left with no words are dropped: they were duplicates, but could no longer be detected as such.
    """
    deduped = lines.dedup_lines(
        alias_passthrough_columns(docs, "doc_id", "text", "n_chars"), keep="last"
    )
    filtered = deduped.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(mixing.WORD_PATTERN)
    )
    return restored(filtered.withColumn("n_chars", F.length("text").cast("long")), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return JaccardJoin(docs).survivors()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to their weights, with a deterministic shuffle to spread out repeated documents."""
    mixed = mixing.explode_copies(
        mixing.allocate_copies(
            alias_passthrough_columns(docs, "doc_id", "text", "source"),
            queries.SOURCE_WEIGHTS,
        )
    )
    shuffled = mixed.withColumn("turn", F.xxhash64("copy", "doc_id", "text")).hint(
        "rebalance", "turn"
    )
    return restored(shuffled.sortWithinPartitions("turn"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of the packed training sequences, with their token ids and a CRC32 checksum of the ids."""
    segments = packing.pack(
        docs,
        named_encoder(queries.PACKING_TOKENIZER),
        queries.END_ID,
        queries.CONTEXT_TOKENS,
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet for the next stage to read.

    A stage's input and scratch tables are deleted as soon as its result is written.
    """
    docs = queries.documents(spark, sf_dir)
    previous = None
    for name, stage in STAGES:
        with scratch_scope() as retain:
            result = settle(stage(spark, docs, sf_dir))
            retain(result)
        log.info("%s gave %d rows", name, result.count)
        if previous:
            previous.discard()
        docs, previous = result.rows, result
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="a new folder for the sequences, one per row"
    )
    parser.add_argument(
        "--pad-id",
        type=int,
        default=0,
        help="the token that fills the last sequence (%(default)s)",
    )
    options = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s: %(message)s")
    log.setLevel(logging.INFO)
    segments = run(build_session(), options.data_dir)
    packing.assemble_sequences(
        segments, options.pad_id, queries.CONTEXT_TOKENS
    ).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
