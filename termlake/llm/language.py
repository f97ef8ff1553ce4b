"""Compression-based language identification: a text compresses best with its own language's dictionary.

Each language gets a zstandard raw-content dictionary of the words with the highest document frequency.
Classification is a single pass over the documents, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlake.functions.literals import create_literal_df
from termlake.llm.frames import (
    limit_arrow_batch_size,
    restored,
    share,
    alias_passthrough_columns,
    text_bytes,
)

UNDETERMINED = "und"

# Together with the dictionary size, this bounds the size of the model that is collected and broadcast.
MAX_LANGUAGES = 1000

# The lowest level that searches a dictionary thoroughly.
_COMPRESSION_LEVEL = 5

# Compress in chunks, because back-references within a long text would shrink the margins between languages.
_CHUNK_BYTES = 2048

# A very short text would be stored uncompressed, at the same size for every language. This
# padding ensures that it is always compressed.
_PADDING = bytes(48)

_NON_LETTER_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language. Ties resolve to the language listed first."""

    dictionaries: dict[str, bytes]


def _tokenize(content: bytes) -> list[bytes]:
    """Split into lowercase words without ASCII digits or punctuation. Text with no letters yields no words."""
    text = content.decode(errors="replace")
    return (
        text.lower().encode().translate(_NON_LETTER_TO_SPACE).split()
        if any(map(str.isalpha, text))
        else []
    )


def fit_language_model(
    docs: DataFrame, texts_per_language: int = 1000, dictionary_bytes: int = 65536
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows where either is null.

    Samples up to ``texts_per_language`` distinct, untruncated texts per language, taking those with the
    smallest hashes. Frequent words go at the end of each dictionary, where back-references are
    cheapest. Languages are ordered by row count, so ties resolve to the most common one.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(2**53)
    labelled = docs.select("lang", "text", uniform_hash.alias("draw")).dropna()
    counts = labelled.groupBy("lang").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("draw").alias("texts")
    )
    languages = counts.orderBy(F.desc("rows"), "lang").take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    @F.arrow_udf("array<binary>")
    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(set(_tokenize(text.as_py()))) for text in texts],
            pa.list_(pa.binary()),
        )

    lang_window = Window.partitionBy("lang")
    # Pre-sample so that only about twice the sample size is shuffled and ranked, however large a language is.
    fractions = [
        {"lang": row.lang, "share": 2 * (texts_per_language + 20) / row.texts}
        for row in languages
    ]
    sample = (
        labelled.join(
            F.broadcast(
                create_literal_df(
                    docs.sparkSession, fractions, "lang string, share double"
                )
            ),
            "lang",
        )
        .filter("draw < share")
        .distinct()
        .withColumn("place", F.row_number().over(lang_window.orderBy("draw")))
        .filter(F.col("place") <= texts_per_language)
        .repartition("draw")
    )
    word_bytes = F.length("word") + 1
    dictionaries = (
        sample.select(
            "lang", F.explode(extract_distinct_words(text_bytes())).alias("word")
        )
        .filter(word_bytes <= dictionary_bytes)
        .groupBy("lang", "word")
        .count()
        .withColumn(
            "filled",
            F.sum(word_bytes).over(
                lang_window.orderBy(F.desc("count"), word_bytes, "word")
            ),
        )
        .filter(F.col("filled") <= dictionary_bytes)
        .groupBy("lang")
        .agg(F.expr("listagg(word, X'20') WITHIN GROUP (ORDER BY filled DESC)"))
    )
    content_by_lang = dict(dictionaries.collect())
    return LanguageModel(
        {row.lang: b" %b " % content_by_lang.get(row.lang, b"") for row in languages}
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content.center(len(content) + 16), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dictionary, write_content_size=False
    )


def _classify(
    text: bytes, compressors: dict[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    words = _tokenize(text)
    if not words or not compressors:
        return UNDETERMINED, 0.0
    content = b" %b " % b" ".join(words)
    chunks = [
        content[start : start + _CHUNK_BYTES] + _PADDING
        for start in range(0, len(content), _CHUNK_BYTES)
    ]
    sizes = {
        lang: sum(map(len, map(compressor.compress, chunks)))
        for lang, compressor in compressors.items()
    }
    best, *others = sorted(sizes, key=sizes.get)
    return best, 1 - sizes[best] / sizes[others[0]] if others else 1.0


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row, based only on its full ``text``.

    ``lang_pred`` is the language with the smallest compressed size. ``score`` is the margin: the relative
    size reduction over the runner-up, 0 for a tie and 1 if the model has only one language.
    ``rejected`` flags low-confidence predictions, whose margin is below ``min_margin``.

    Null texts and texts with no letters are labelled ``und`` with score 0 and rejected, as is every text
    if the model is empty. Duplicate rows get the same result. Empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    dictionaries = share(docs.sparkSession, model.dictionaries)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in dictionaries.value.items()
        }
        for texts in batches:
            yield pa.array(
                [_classify(text.as_py(), compressors) for text in texts],
                _PREDICTION_TYPE,
            )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    predictions = alias_passthrough_columns(docs, "text").withColumn(
        "verdict", predict.asNondeterministic()(text_bytes())
    )
    is_rejected = (F.col("score") < min_margin) | (F.col("lang_pred") == UNDETERMINED)
    flagged = predictions.select("*", "verdict.*").withColumn("rejected", is_rejected)
    return restored(flagged, docs, "lang_pred", "score", "rejected")
