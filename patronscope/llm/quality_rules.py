"""Quality filters that compare documents with per-language reference distributions, using only SQL functions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from patronscope.llm.words import NON_WHITESPACE, words_sql
from patronscope.operators.groups import aggregate, join_null_safe, with_group_values
from patronscope.runtime import materialize

# Character histogram bins: lowercase and caseless letters, whitespace, each class below, and everything else.
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_CHARACTER_CLASSES = {
    "symbols": "#*$%&|<>",
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "pauses": ".,;:",
}

# Common word candidates must be short and contain only lowercase or caseless letters.
_IS_FUNCTION_WORD = f"length(word) <= 8 AND NOT word RLIKE r'[^{_PLAIN_LETTERS}]'"

# Total weight per document, split evenly across its words so that long texts do not dominate a reference.
_VOTES_PER_DOCUMENT = 10**7


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances are base-2 Jensen-Shannon distances, from 0 (identical) to 1 (disjoint)."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_character_distance: float = 0.2
    max_word_distance: float = 0.25
    common_words: int = 16
    # Minimum sample sizes: histograms of shorter texts and references from fewer documents are unreliable.
    min_histogram_characters: int = 200
    min_histogram_words: int = 50
    min_reference_documents: int = 10


def build_language_references(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build reference character and word distributions per ``lang`` from sufficiently long documents.

    ``character_shares`` holds the median proportion of each character class, which is robust to a minority of
    low-quality documents. ``word_shares`` holds the mean proportion of each of the ``common_words`` (ties broken in
    code point order) and of all other words combined. Null languages and those with too few documents are omitted.
    """
    texts = documents.filter("lang IS NOT NULL").select("lang", "text")
    eligible_texts = texts.filter(
        f"length(text) >= {max(rules.min_histogram_characters, 1)}"
    )
    counts = _let(
        _character_counts("text", "letters"),
        letters=r"regexp_replace(text, r'[\x20\x09-\x0D]+', '')",
    )
    binned = eligible_texts.selectExpr(
        "lang", f"posexplode({_normalize_counts(counts)}) AS (bin, share)"
    )
    # Round to limit the number of distinct values the exact median has to track.
    medians = aggregate(
        binned,
        ["lang", "bin"],
        share="median(rint(share * 1000))",
        documents="count(*)",
    )
    character_references = aggregate(
        medians.filter(f"documents >= {rules.min_reference_documents}"),
        ["lang"],
        medians="array_sort(collect_list(struct(bin, share))).share",
    ).selectExpr("lang", f"{_normalize_counts('medians')} AS character_shares")
    return materialize(
        join_null_safe(
            character_references, _build_word_references(texts, rules), ["lang"], "left"
        )
    )


def evaluate_quality(
    documents: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics and check each row against ``references``, built from ``documents`` by default.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words`` (words covered by a repeated trigram), ``base_failed`` (too short or too
    repetitive), ``kept``, ``character_distance`` and ``word_distance``. A document is kept unless it fails the base
    rules or one of its distances exceeds the limit by more than the sampling noise allowed for its length.

    A distance is null, and never causes rejection, if the text is too short or its language has no reference. Null
    text is treated as empty and fails. Rows are evaluated independently, regardless of id. Empty input produces empty
    output. Texts are never truncated, and other columns are ignored.
    """
    references = (
        build_language_references(documents, rules)
        if references is None
        else references
    )
    texts = documents.selectExpr("doc_id", "lang", "coalesce(text, '') AS text")
    lines = f"filter(split(text, '\\n'), line -> line RLIKE r'{NON_WHITESPACE}')"
    hits = _let(
        "filter(words, word -> find_in_set(word, listed) > 0)",
        listed="array_join(common_words, ',')",
    )
    hit_counts = (
        "transform(common_words, word -> size(hits) - size(array_remove(hits, word)))"
    )
    metrics_sql = f"""named_struct(
        'n_words', bigint(size(words)),
        'n_dup_lines', bigint({_let("size(lines) - size(array_distinct(lines))", lines=lines)}),
        'n_repeat_words', bigint({_count_repeated_words("words")}),
        'character_counts', {_let(_character_counts("text", "letters"), letters="concat_ws('', words)")},
        'word_counts', {_let(f"array_append({hit_counts}, size(words) - size(hits))", hits=hits)})"""
    # Use a generator so the metrics are evaluated once, however many downstream columns and filters reference them.
    metrics = with_group_values(texts, references, ["lang"], "left").selectExpr(
        "doc_id",
        "length(text) AS n_chars",
        "character_shares",
        "word_shares",
        f"inline(transform(array({words_sql('text')}), words -> {metrics_sql}))",
    )
    scored = metrics.selectExpr(
        "*",
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeated_percent} * n_words AS base_failed",
        f"if(n_chars >= {rules.min_histogram_characters}, {_jensen_shannon_distance('character')}, NULL) AS character_distance",
        f"if(n_words >= {rules.min_histogram_words}, {_jensen_shannon_distance('word')}, NULL) AS word_distance",
    )
    is_character_outlier = _exceeds_distance_limit(
        "character", rules.max_character_distance, "n_chars"
    )
    is_word_outlier = _exceeds_distance_limit(
        "word", rules.max_word_distance, "n_words"
    )
    return scored.selectExpr(
        "doc_id",
        "n_words",
        "bigint(n_chars - character_counts[1]) AS word_chars",
        "bigint(character_counts[2]) AS n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        f"NOT (base_failed OR {is_character_outlier} OR {is_word_outlier}) AS kept",
        "character_distance",
        "word_distance",
    )


def _build_word_references(texts: DataFrame, rules: QualityRules) -> DataFrame:
    tokenized = texts.selectExpr(
        "lang", f"explode(array({words_sql('text')})) AS words"
    )
    weighted_docs = tokenized.filter(
        f"size(words) >= {max(rules.min_histogram_words, 1)}"
    ).selectExpr("lang", f"ceil({_VOTES_PER_DOCUMENT} / size(words)) AS votes", "words")
    weighted_words = weighted_docs.selectExpr("lang", "votes", "explode(words) AS word")
    word_totals = aggregate(
        weighted_words,
        ["lang", f"if({_IS_FUNCTION_WORD}, word, NULL) AS candidate"],
        votes="sum(votes)",
    )
    word_totals = materialize(word_totals, columnar=True)
    ranked = word_totals.filter("candidate IS NOT NULL").selectExpr(
        "*",
        "row_number() OVER (PARTITION BY lang ORDER BY votes DESC, candidate) AS place",
    )
    top_words = aggregate(
        ranked.filter(f"place <= {rules.common_words}"),
        ["lang"],
        leaders="array_sort(collect_list(struct(place, candidate, votes)))",
    )
    weights_sql = "array_append(leaders.votes, aggregate(leaders.votes, all_votes, (rest, votes) -> rest - votes))"
    return join_null_safe(
        top_words, aggregate(word_totals, ["lang"], all_votes="sum(votes)"), ["lang"]
    ).selectExpr(
        "lang",
        "leaders.candidate AS common_words",
        f"{_normalize_counts(weights_sql)} AS word_shares",
    )


def _let(body: str, **binding: str) -> str:
    """Build SQL that binds a name in ``body`` to a value evaluated only once, which an alias does not guarantee."""
    ((name, value),) = binding.items()
    return f"transform(array({value}), {name} -> {body})[0]"


def _character_counts(text: str, non_whitespace: str) -> str:
    """Build SQL for the character histogram of ``text``, given the same text with whitespace removed."""
    class_counts = [
        f"length(regexp_replace(rest, r'[^{char_class}]+', ''))"
        for char_class in _CHARACTER_CLASSES.values()
    ]
    other_count = f"length(regexp_replace(rest, r'[{''.join(_CHARACTER_CLASSES.values())}]+', ''))"
    bins = [
        f"length({non_whitespace}) - length(rest)",
        f"length({text}) - length({non_whitespace})",
        *class_counts,
        other_count,
    ]
    return _let(
        f"array({', '.join(bins)})",
        rest=f"regexp_replace({non_whitespace}, r'[{_PLAIN_LETTERS}]+', '')",
    )


def _count_repeated_words(words: str) -> str:
    """Build SQL that counts the words covered by a repeated trigram.

    Sorting makes equal trigrams adjacent, keeping the cost at O(n log n) even for very long texts. Trigrams are first
    sorted as integers, with the hash in the high bits and the start offset in the low bits. Only those that share a
    hash are then sorted as strings.
    """
    trigram_words = f"{words}[start], {words}[start + 1], {words}[start + 2]"
    start_words = f"slice({words}, 1, greatest(size({words}) - 2, 0))"
    keys = f"sort_array(transform({start_words}, (word, start) -> shiftleft(xxhash64({trigram_words}), 32) + start))"
    shares_hash = " OR ".join(
        f"shiftright(key ^ get(keys, at {sign} 1), 32) = 0" for sign in "-+"
    )
    starts = _let(
        f"transform(filter(keys, (key, at) -> {shares_hash}), key -> int(key & {2**31 - 1}))",
        keys=keys,
    )
    trigrams = f"sort_array(transform({starts}, start -> struct(concat_ws(' ', {trigram_words}) AS spelling, start)))"
    is_duplicate = "run.spelling = get(runs, at - 1).spelling OR run.spelling = get(runs, at + 1).spelling"
    positions = f"transform(filter(runs, (run, at) -> {is_duplicate}), run -> sequence(run.start, run.start + 2))"
    return _let(f"size(array_distinct(flatten({positions})))", runs=trigrams)


def _normalize_counts(counts: str) -> str:
    total = "aggregate(bins, 0D, (total, count) -> total + count)"
    return _let(
        _let("transform(bins, count -> try_divide(count, whole))", whole=total),
        bins=counts,
    )


def _jensen_shannon_distance(kind: str) -> str:
    terms = " + ".join(
        f"if({prob} = 0, 0, {prob} * log2(2 * {prob} / (own + usual)))"
        for prob in ("own", "usual")
    )
    per_bin = f"zip_with({_normalize_counts(f'{kind}_counts')}, {kind}_shares, (own, usual) -> {terms})"
    return f"sqrt(abs(aggregate({per_bin}, 0D, (total, term) -> total + term) / 2))"


def _exceeds_distance_limit(kind: str, limit: float, sample_size: str) -> str:
    """Build a SQL predicate that checks whether a distance exceeds ``limit`` after allowing for sampling noise.

    The expected divergence of n samples over k bins from their source distribution is about (k - 1) / (8 n ln 2).
    Twice that is added to the squared limit as a tolerance.
    """
    sampling_noise = (
        f"try_divide(size({kind}_shares) - 1, {8 * math.log(2)}D * {sample_size})"
    )
    return (
        f"coalesce(pow({kind}_distance, 2) > {limit**2}D + 2 * {sampling_noise}, false)"
    )
