"""Pure-Python reference implementations of the operators. Documents are (id, text) pairs."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, cycle, groupby, product, zip_longest


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold_case(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def null_last(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def compute_source_targets(docs, weights, max_rate):
    """Return each source's word count and exact target size, given (source, text) pairs."""
    sizes = Counter()
    for source, text in docs:
        sizes[source] += len(words(text))
    remaining_weights = dict(
        zip(sorted(sizes, key=lambda source: (source is None, source)), cycle(weights))
    )
    targets = {}
    for source in sorted(
        remaining_weights,
        key=lambda source: Fraction(sizes[source], remaining_weights[source]),
    ):
        quota = Fraction(remaining_weights[source], sum(remaining_weights.values())) * (
            sizes.total() - sum(targets.values())
        )
        targets[source] = min(quota, Fraction(max_rate * sizes[source]))
        del remaining_weights[source]
    return {source: (size, targets[source]) for source, size in sizes.items()}


def remove_shared_lines(docs, min_length, min_documents, select_owner):
    """Deduplicate lines across documents, yielding (id, text, line count, dropped line count) for each."""

    def normalize_line(line):
        return fold_case(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in docs:
        for line_key in {normalize_line(line) for line in (text or "").split("\n")}:
            doc_ids_by_line[line_key].append(doc_id)
    owner_by_line = {
        line_key: select_owner(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        for line_key, doc_ids in doc_ids_by_line.items()
        if len(line_key) >= min_length and len(doc_ids) >= min_documents
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def remove_repeated_bytes(docs, window_size):
    """Remove every occurrence of a repeated byte window, yielding (id, retained bytes, removed spans) per document."""
    contents = [(text or "").encode() for _, text in docs]
    counts = Counter(
        content[i : i + window_size]
        for content in contents
        for i in range(len(content) - window_size + 1)
    )
    for (doc_id, _), content in zip(docs, contents):
        removal_mask = bytearray(len(content))
        for i in range(len(content) - window_size + 1):
            if counts[content[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"\1" * window_size
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        ), spans


def remove_duplicate_passages(docs, ngram_size):
    """Deduplicate word n-grams, yielding (id, retained words, word count, removed word count) per document."""

    def extract_ngrams(text):
        tokens = words(text)
        return [
            tuple(tokens[i : i + ngram_size])
            for i in range(len(tokens) - ngram_size + 1)
        ]

    first_doc_by_ngram = {}
    for doc_id, text in sorted(docs, key=lambda doc: null_last(doc[0])):
        for ngram in extract_ngrams(text):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in docs:
        removed_indices, seen = set(), set()
        for i, ngram in enumerate(extract_ngrams(text)):
            if first_doc_by_ngram[ngram] != doc_id or ngram in seen:
                removed_indices.update(range(i, i + ngram_size))
            seen.add(ngram)
        retained_words = tuple(
            word for i, word in enumerate(words(text)) if i not in removed_indices
        )
        yield doc_id, retained_words, len(words(text)), len(removed_indices)


def compute_shingles(text, shingle_size):
    tokens = words(fold_case(text))
    return frozenset(
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    )


def find_similar_pairs(docs, shingle_size, threshold):
    """Return the index pairs of documents whose Jaccard similarity is at least ``threshold``."""
    sets = [compute_shingles(text, shingle_size) for _, text in docs]
    pairs = combinations((i for i, shingles in enumerate(sets) if shingles), 2)
    return [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]


def find_near_duplicate_groups(docs, shingle_size, threshold):
    """Yield (id, shingle count, smallest id in its connected component) for each document."""
    components = [{i} for i in range(len(docs))]
    for a, b in find_similar_pairs(docs, shingle_size, threshold):
        merged = components[a] | components[b]
        for member in merged:
            components[member] = merged
    for (doc_id, text), component in zip(docs, components):
        yield doc_id, len(compute_shingles(text, shingle_size)), min(
            (docs[i][0] for i in component), key=null_last
        )


def distance(one, other):
    total = 0.0
    for a, b in zip_longest(one, other, fillvalue=0.0):
        total += (a - b) * (a - b)
    return math.sqrt(total)


def find_nearest_neighbors(queries, candidates, count, cost_fn):
    """Yield (query id, rank, neighbor id, cost) for each query's lowest-cost candidates, given (id, vector) pairs."""
    pairs = sorted(
        (a, cost_fn(query, candidate), b)
        for (a, query), (b, candidate) in product(queries, candidates)
        if a != b
    )
    for query_id, group in groupby(pairs, key=lambda pair: pair[0]):
        for rank, (_, cost, neighbor_id) in zip(range(1, count + 1), group):
            yield query_id, rank, neighbor_id, cost


def find_collocations(docs, min_count, max_words, subsumption_percent, count):
    """Yield the top collocations per language, given (id, text, language) tuples.

    Each row is (language, rank, phrase, phrase count, left count, right count, total words, score).
    """
    counts = Counter()
    for _, text, lang in docs:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", fold_case(text)):
            tokens = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(tokens)):
                for length in range(min(max_words, len(tokens) - start) + 1):
                    counts[
                        "und" if lang is None else lang,
                        tuple(tokens[start : start + length]),
                    ] += 1
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= min_count
    }
    subsumed = {
        (lang, phrase[start:end])
        for (lang, phrase), freq in candidates.items()
        for start, end in combinations(range(len(phrase) + 1), 2)
        if end - start < len(phrase)
        and 100 * freq >= subsumption_percent * counts[lang, phrase[start:end]]
    }
    rows_by_language = defaultdict(list)
    for lang, phrase in candidates.keys() - subsumed:
        freq, total = counts[lang, phrase], counts[lang, ()]
        split_counts = [
            (counts[lang, phrase[:i]], counts[lang, phrase[i:]])
            for i in range(1, len(phrase))
        ]
        scored_splits = [
            (
                " ".join(phrase),
                freq,
                left,
                right,
                total,
                1000 * freq * total // (left * right),
            )
            for left, right in split_counts
        ]
        rows_by_language[lang].append(min(scored_splits, key=lambda split: split[-1]))
    for lang, rows in rows_by_language.items():
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(rows[:count], 1))


def hard_negatives(
    anchors, candidates, max_positives, max_negatives, min_percent, max_percent
):
    """Mine hard negatives from (id, label, vector) tuples.

    Yield (anchor id, positive id, rank, negative id, positive score, negative score).
    """

    def prepare_vectors(rows):
        valid_rows = (
            row
            for row in rows
            if None not in row
            and all(x is not None and math.isfinite(x) for x in row[2])
        )
        deduplicated = {
            vec_id: (label, vector)
            for vec_id, label, vector in sorted(valid_rows, reverse=True)
        }
        return [
            (vec_id, label, [math.floor(256 * Fraction(x)) for x in vector])
            for vec_id, (label, vector) in deduplicated.items()
        ]

    candidate_vectors = prepare_vectors(candidates)
    for anchor_id, anchor_label, anchor in prepare_vectors(anchors):
        scored = sorted(
            (-sum(x * y for x, y in zip(anchor, vector)), vec_id, label)
            for vec_id, label, vector in candidate_vectors
        )
        positives = [
            (vec_id, -cost)
            for cost, vec_id, label in scored
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -cost) for cost, vec_id, label in scored if label != anchor_label
        ]
        for positive_id, positive_score in positives[:max_positives]:
            in_range = [
                (vec_id, score)
                for vec_id, score in negatives
                if min_percent * positive_score
                <= 100 * score
                <= max_percent * positive_score
            ]
            for rank, (negative_id, score) in enumerate(in_range[:max_negatives], 1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score
