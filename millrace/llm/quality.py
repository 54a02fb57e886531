"""Rejecting documents whose characters or common words are unlike those of their language.

A document has two histograms: of its characters by class, and of its words over the commonest
short words of its language and one bin for all others. Each is compared with the language's
reference by the Jensen-Shannon distance. Only built-in functions run, and no text is shuffled.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from millrace.functions.expressions import holds, bind_once
from millrace.llm import columns
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import top_per_key
from millrace.plans.barrier import evaluate_once
from millrace.plans.slices import asc, desc
from millrace.workspace import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
CHARACTER_CLASSES = ("letter", "space", "capital", "digit", "symbol", "stop", "other")
BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The classes after letters without capitals and white space, and before all other characters.
_CLASS_PATTERNS = (r"\p{Lu}\p{Lt}", r"\p{N}", SYMBOLS, ".,")


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document must keep.

    The base rules reject a text of under ``min_words`` words, or with over ``max_repeat_percent``
    of them in repeated windows. A language's ``common_words`` are its most frequent ones of up to
    ``common_word_length`` characters: its function words, which depend least on the topic.

    The distances run from 0 to 1. Three guards allow for length: each limit is raised by
    ``noise_allowance`` times the divergence that chance alone gives a sample of the document's
    size, words are compared only from ``min_words_to_compare`` on, and a language needs
    ``min_reference_words`` to be a reference. Documents of a smaller or null language are judged
    by their characters only, against all languages together.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    common_words: int = 16
    common_word_length: int = 4
    max_character_distance: float = 0.2
    max_word_distance: float = 0.2
    noise_allowance: float = 2.0
    min_words_to_compare: int = 50
    min_reference_words: int = 2_000


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """One row for each of ``docs``, which has ``doc_id``, ``text`` and ``lang``.

    It holds the id, the ``BASE_MEASURES``, ``base_failed``, ``kept``, ``character_distance`` and
    ``word_distance``; a distance is null where a guard applies. References come from the texts
    of ``trusted``, by default ``docs`` itself, that pass the base rules. They are then taken
    again from those that they keep, so that the junk in a corpus does not blur them.

    A null text has no words and fails. Repeated rows and null ids are judged like any other,
    texts are measured whole, and further columns are ignored.
    """
    vocabulary = _build_vocabulary(docs if trusted is None else trusted, rules)
    measures = _compute_metrics(docs, vocabulary, rules)
    models = (
        measures if trusted is None else _compute_metrics(trusted, vocabulary, rules)
    )
    typical = _apply_quality_rules(
        models, models.filter("NOT base_failed"), rules
    ).filter("kept")
    verdict = "base_failed", "kept", "character_distance", "word_distance"
    return _apply_quality_rules(measures, typical, rules).select(
        "doc_id", *BASE_METRICS, *verdict
    )


def _apply_quality_rules(
    measures: DataFrame, models: DataFrame, rules: QualityRules
) -> DataFrame:
    """``measures`` with their distances from the summed histograms of ``models``, and ``kept``."""
    references = materialize(_build_reference_histograms(models, rules), "references")
    overall = references.agg(_sum_bins("classes", len(CHARACTER_CLASSES))).first()[0]

    is_known = col("language.value").isNotNull() & (
        col("n_words") >= rules.min_reference_words
    )
    known = references.filter(is_known).select(
        "language",
        col("classes").alias("usual_classes"),
        col("common").alias("usual_common"),
    )
    usual_classes = coalesce("usual_classes", lit(overall).cast("array<bigint>"))
    long_enough = col("n_words") >= rules.min_words_to_compare
    compared = lookup_join(measures, known, "language", "left").withColumns(
        {
            "character_distance": jensen_shannon_distance(
                col("classes"), usual_classes
            ),
            "word_distance": when(
                long_enough, jensen_shannon_distance(col("common"), col("usual_common"))
            ),
        }
    )

    def too_far(distance: str, limit: float, histogram: str) -> Column:
        by_chance = try_divide(size(histogram) - 1, 8 * math.log(2) * col("n_words"))
        return holds(col(distance) ** 2 > limit**2 + rules.noise_allowance * by_chance)

    rejected = (
        col("base_failed")
        | too_far("character_distance", rules.max_character_distance, "classes")
        | too_far("word_distance", rules.max_word_distance, "common")
    )
    return compared.withColumn("kept", ~rejected)


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """The Jensen-Shannon distance in bits between two histograms. Null if either is empty."""

    def shares(histogram: Column) -> Column:
        totals = array_repeat(_sum_counts(histogram), size(histogram))
        return zip_with(
            histogram, totals, lambda count, total: try_divide(count, total)
        )

    def divergence(p: Column, q: Column) -> Column:
        terms = (when(x == 0, 0.0).otherwise(x * log2(2 * x / (p + q))) for x in (p, q))
        return sum(terms) / 2

    terms = zip_with(shares(counts), shares(other_counts), divergence)
    return sqrt(F.abs(aggregate(terms, lit(0.0), lambda total, term: total + term)))


def _sum_counts(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("bigint"), lambda total, count: total + count)


def _language_key() -> Column:
    return columns.null_safe_key("lang").alias("language")


def _build_vocabulary(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Each language's ``vocabulary``, with ties by code point, and a ``pattern`` that finds it."""
    short = _extract_matching_words(lit(rf"\S{{1,{rules.common_word_length}}}+"))
    counts = (
        docs.select("lang", explode(short).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    top = top_per_key(
        counts, ["lang"], [desc("count"), asc("word")], rules.common_words
    )
    literal = regexp_replace("word", r"\p{Punct}", r"\\$0")
    vocabularies = top.groupBy(_language_key()).agg(
        sort_array(collect_list("word")).alias("vocabulary"),
        array_join(collect_list(literal), "|").alias("pattern"),
    )
    return materialize(vocabularies, "common_words")


def _extract_matching_words(pattern: Column) -> Column:
    """The words of ``text`` that match ``pattern`` from start to end."""
    bounded = concat(lit(r"\s("), pattern, lit(r")(?!\S)"))
    return regexp_extract_all(concat(lit(" "), "text"), bounded, 1)


def _compute_metrics(
    docs: DataFrame, vocabulary: DataFrame, rules: QualityRules
) -> DataFrame:
    """The base measures of each document and its histograms, ``classes`` and ``common``."""
    texts = docs.select(
        "doc_id", _language_key(), coalesce("text", lit("")).alias("text")
    )
    texts = lookup_join(texts, vocabulary, "language", "left")
    texts = evaluate_once(texts, "words", columns.words("text"))
    # Most of a text is small letters and spaces. The rarer classes are counted in what is left.
    marked = regexp_replace("text", r"[a-z\s\p{Ll}\p{Lm}\p{Lo}\p{M}]+", "")
    texts = evaluate_once(texts, "marked", marked)

    lines = F.filter(split("text", "\n"), lambda line: line.rlike(columns.WORD_PATTERN))
    rare = [
        length(regexp_replace("marked", f"[^{each}]+", "")) for each in _CLASS_PATTERNS
    ]
    counted = struct(
        size("words").cast("bigint").alias("n_words"),
        length(array_join("words", "")).alias("word_chars"),
        bind_once(lines, lambda all_: size(all_) - size(array_distinct(all_))).alias(
            "n_dup_lines"
        ),
        _count_repeated_words(col("words")).alias("n_repeat_words"),
        length("text").alias("n_chars"),
        length("marked").alias("n_marked"),
        array(*rare).alias("rare"),
        _count_vocabulary_words(rules.common_words).alias("common"),
    )
    counts = texts.select("doc_id", "language", inline(array(counted)))

    n_words = col("n_words")
    word_chars = col("word_chars")
    rare = col("rare")
    classes = concat(
        array(word_chars - col("n_marked"), col("n_chars") - word_chars),
        rare,
        array(col("n_marked") - _sum_counts(rare)),
    )
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    measures = counts.withColumn(
        "n_symbols", rare[_CLASS_PATTERNS.index(SYMBOLS)]
    ).select(
        "doc_id",
        "language",
        *(col(name).cast("bigint") for name in BASE_METRICS),
        ((n_words < rules.min_words) | repetitive).alias("base_failed"),
        classes.alias("classes"),
        concat("common", array(n_words - _sum_counts(col("common")))).alias("common"),
    )
    return materialize(measures, "quality_measures")


def _count_vocabulary_words(bins: int) -> Column:
    """How often each word of the row's ``vocabulary`` is in its text, padded to ``bins``."""

    def count_each(found: Column) -> Column:
        def count(i: Column) -> Column:
            others = coalesce(array_remove(found, get("vocabulary", i)), found)
            return size(found) - size(others)

        return transform(sequence(lit(0), lit(bins - 1)), count)

    return bind_once(
        coalesce(_extract_matching_words(col("pattern")), array()), count_each
    )


def _count_repeated_words(words: Column) -> Column:
    """The number of ``words`` in windows that occur more than once, the first included."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            return entry["text"].isin(
                get(ordered, i - 1)["text"], get(ordered, i + 1)["text"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        def newly(start: Column, i: Column) -> Column:
            return least(start - get(found, i - 1), lit(REPEAT_WINDOW))

        return _sum_counts(transform(found, newly))

    def entry(start: Column) -> Column:
        window = array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return struct(window.alias("text"), start.alias("start"))

    exact = bind_once(
        bind_once(sort_array(transform(starts, entry)), repeated_starts), covered
    )
    # Most texts repeat nothing, which distinct hashes prove without sorting any window.
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(
            size(array_distinct(_hash_windows(words))) > size(words) - REPEAT_WINDOW, 0
        )
        .otherwise(exact)
    )


def _hash_windows(words: Column) -> Column:
    """A hash of every window, by doubling: from words to pairs, to fours and to eights."""

    def doubled(hashes: Column, width: int) -> Column:
        def join(left: Column, right: Column) -> Column:
            return shiftleft(left, 4 * width).bitwiseXOR(right)

        count = size(hashes) - width
        return zip_with(
            F.slice(hashes, 1, count), F.slice(hashes, width + 1, count), join
        )

    hashes = transform(words, lambda word: crc32(word))
    for width in (1, 2, 4):
        hashes = bind_once(hashes, partial(doubled, width=width))
    return hashes


def _build_reference_histograms(measures: DataFrame, rules: QualityRules) -> DataFrame:
    return measures.groupBy("language").agg(
        F.sum("n_words").alias("n_words"),
        _sum_bins("classes", len(CHARACTER_CLASSES)),
        _sum_bins("common", rules.common_words + 1),
    )


def _sum_bins(histogram: str, bins: int) -> Column:
    return array(*(F.sum(col(histogram)[i]) for i in range(bins))).alias(histogram)
