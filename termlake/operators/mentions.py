"""Find exact matches of names, of any length, in free text.

Name prefixes are only used to select candidate n-grams; a match is always confirmed by an
equi-join on the full name. Neither the names nor the texts have to fit in memory.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlake.functions.text import words
from termlake.operators.skew import lookup, force_shuffle_join
from termlake.workspace import run_concurrently, materialize

_PREFIX_WORDS = 2


def _ngram_at(position: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", position + 1, length), " ")


def find_name_matches(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Find every n-gram of a text's ``words`` that equals the ``words`` of a name.

    ``text_id`` must be unique in ``texts``. Returns ``text_id``, ``word_pos``, the ``name`` as one string, and
    whether the match is ``outermost``, that is, not contained in a longer match.
    """
    names = names.filter("size(words) > 0")
    lengths_by_prefix = names.groupBy(
        F.xxhash64(_ngram_at(0, _PREFIX_WORDS)).alias("opening")
    ).agg(F.collect_set(F.size("words")).alias("lengths"))
    prefix_hashes = F.transform(
        "words",
        lambda _, pos: F.array(
            *(F.xxhash64(_ngram_at(pos, n + 1)) for n in range(_PREFIX_WORDS))
        ),
    )
    prefixes = texts.select(
        "text_id", F.posexplode(prefix_hashes).alias("word_pos", "openings")
    )
    prefixes = prefixes.select(
        "text_id", "word_pos", F.explode("openings").alias("opening")
    )
    candidate_spans = (
        lookup(prefixes, force_shuffle_join(lengths_by_prefix), "opening")
        .select("text_id", "word_pos", F.explode("lengths").alias("length"))
        .groupBy("text_id")
        .agg(F.collect_set(F.struct("word_pos", "length")).alias("places"))
    )
    valid_spans = F.filter(
        "places", lambda span: span.word_pos + span.length <= F.size("words")
    )
    ngrams = F.transform(
        valid_spans,
        lambda span: span.withField("name", _ngram_at(span.word_pos, span.length)),
    )
    candidates = texts.join(force_shuffle_join(candidate_spans), "text_id").select(
        "text_id", F.inline(ngrams)
    )
    full_names = names.select(F.array_join("words", " ").alias("name")).distinct()
    matches = lookup(candidates, force_shuffle_join(full_names), "name", "left_semi")

    end = F.col("word_pos") + F.col("length")
    window = Window.partitionBy("text_id").orderBy("word_pos", F.desc("length"))
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return matches.select(
        "text_id",
        "word_pos",
        "name",
        (end > F.coalesce(prev_max_end, F.lit(0))).alias("outermost"),
    )


def tag_term_mentions(
    texts: DataFrame, terms: DataFrame, synonyms: DataFrame
) -> DataFrame:
    """Find the outermost label and synonym matches in each ``text`` and resolve them to terms.

    ``text_id`` must be unique in ``texts``. ``term_count`` is the number of terms with the matched name.
    ``best_term_id`` is the smallest ``term_id`` among them, preferring label matches over synonym matches.
    """
    term_synonyms = lookup(
        synonyms.selectExpr("term_id AS id", "synonym"), force_shuffle_join(terms), "id"
    )
    all_names = terms.selectExpr("term_id", "label AS name", "true AS is_label").union(
        term_synonyms.selectExpr("term_id", "synonym", "false")
    )
    name_index = all_names.groupBy(words("name").alias("words")).agg(
        F.expr("count(DISTINCT term_id) AS term_count"),
        F.expr(
            "coalesce(min(if(is_label, term_id, NULL)), min(term_id)) AS best_term_id"
        ),
    )
    tokenized_texts, names = run_concurrently(
        terms.sparkSession,
        lambda: materialize(texts.select("text_id", words("text").alias("words"))),
        lambda: materialize(name_index),
    )
    matches = find_name_matches(tokenized_texts, names).filter("outermost")
    tagged = lookup(
        matches,
        force_shuffle_join(names.withColumn("name", F.array_join("words", " "))),
        "name",
    )
    return tagged.select("text_id", "word_pos", "name", "term_count", "best_term_id")
