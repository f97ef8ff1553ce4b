"""Queries that take ``(spark, data_dir)``, apply one operator to a whole table and return per-row results.

``data_dir`` contains ``documents.parquet`` and ``embeddings.parquet``. Tokenizer files are loaded from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable. The queries return text
digests; the underlying operators return the full text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake.llm import (
    bin_packing,
    collocations,
    language,
    lines,
    mixing,
    neighbours,
    packing,
    repeats,
    substrings,
    token_counts,
    top_products,
)
from termlake.llm.encoding import named_encoder
from termlake.llm.frames import normalize_whitespace, text_bytes
from termlake.llm.jaccard import JaccardJoin
from termlake.workspace import allocate_temporary_folder

SOURCE_WEIGHTS = (1, 2, 3)
CONTEXT_TOKENS = 2048
END_ID = 1
COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout split excluded from training. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``taken`` from each document for a weighted mix the same size as the corpus."""
    allocated = mixing.allocate_copies(documents(spark, data_dir), SOURCE_WEIGHTS)
    return allocated.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate frequent lines, keeping each in the last document that has it, and return per-document stats."""
    deduped = lines.dedup_lines(
        documents(spark, data_dir).select("doc_id", "text"), keep="last"
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text_bytes(), 256).alias("kept_sha256")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` documents."""
    docs = documents(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_count(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count tokens and flag documents over the context length. Without a ``cache_dir``, the cache starts empty."""
    temp_dir = None if cache_dir else allocate_temporary_folder(spark)
    cache = token_counts.TokenCountCache(spark, cache_dir or temp_dir.path)
    if temp_dir:
        temp_dir.remove_at_exit()
    docs = documents(spark, data_dir).select("doc_id", "text")
    counts = token_counts.count_tokens(
        docs, named_encoder(COUNTING_TOKENIZER, tokenizer_dir), cache
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring and return per-document stats."""
    deduped = repeats.remove_repeats(
        documents(spark, data_dir).select("doc_id", "text")
    )
    n_bytes = F.length(text_bytes())
    return deduped.select(
        "doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        (n_bytes - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize vectors to steps of 1/256 and return the top 5 inner products for each id divisible by 50."""
    vectors = top_products.quantize(embeddings(spark, data_dir), scale=256)
    return top_products.top_k_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return JaccardJoin(documents(spark, data_dir)).components()


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence, and return per-document stats."""
    deduped = substrings.dedup_substrings(
        documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalize_whitespace()), 256).alias("kept_sha256"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return the position of each chunk."""
    encoder = named_encoder(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.pack(documents(spark, data_dir), encoder, END_ID, CONTEXT_TOKENS)
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the graph index for the 10 approximate nearest neighbours of each vector with an id divisible by 100."""
    vectors = embeddings(spark, data_dir)
    return neighbours.nearest_neighbours(
        vectors.filter("vec_id % 100 = 0"), neighbours.build_index(vectors), k=10
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    return collocations.get_top_phrases_per_language(
        collocations.score_phrases(documents(spark, data_dir)), 2000
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return chunk positions after best-fit packing, which splits only documents longer than a training sequence."""
    encoder = named_encoder(COUNTING_TOKENIZER, tokenizer_dir)
    chunks = bin_packing.pack_best_fit(
        documents(spark, data_dir), encoder, end_id=0, sequence_length=CONTEXT_TOKENS
    )
    return chunks.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )
