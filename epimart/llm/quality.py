"""Quality filtering that compares a document's character and word distributions with its language's.

Each text has two histograms: characters by class, and words with one bin for each of the language's
most common words plus one for the rest. Each is compared with the language reference by Jensen-Shannon
distance, which ranges from 0 for identical distributions to 1 for disjoint ones. All metrics are
row-level Spark expressions, so the texts are never shuffled.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.llm.columns import (
    bind_once,
    pack_columns,
    text_or_empty,
    unpack_columns,
    words_of,
)
from epimart.llm.staging import stage_and_free_shuffle

# Character classes, in addition to the bins for plain letters, word breaks and all other characters.
_CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "punctuation": r""".,;:'"()\-""",
}
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_SYMBOLS = r"#*$%&|<>"

# Thresholds for including a text in its language reference: the minimum distinct words / sqrt(word count),
# and the maximum fractions of special characters (neither plain letters nor whitespace) and of symbols.
_MIN_DIVERSITY = 4
_MAX_UNUSUAL_SHARE = 0.2
_MAX_SYMBOL_SHARE = 0.03

# A text with at least this many copies is counted once, so that duplicates cannot dominate a reference.
_DUPLICATE_CAP = 10

# Common words approximate function words, so they must be alphabetic and at most this long.
_COMMON_WORD_CHARS = 4

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = (
    *METRIC_COLUMNS,
    "base_failed",
    "kept",
    "character_distance",
    "word_distance",
)


class QualityRules(NamedTuple):
    """Quality thresholds that a document must meet.

    Attributes:
        min_words: shorter texts fail without being compared with a reference.
        max_repeated_percent: the maximum percentage of words covered by repeated trigrams.
        character_distance, word_distance: the maximum distances for a very long text. They are the
            axes of an ellipse, so a text that deviates on both has less tolerance on each.
        character_noise, word_noise: allowance for sampling noise in short texts. The limit on the
            squared distance is raised by this value divided by the word count.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    character_distance: float = 0.25
    word_distance: float = 0.33
    character_noise: float = 4.0
    word_noise: float = 5.0


def build_language_references(
    documents: DataFrame, num_common_words: int = 16, min_words: int = 2000
) -> DataFrame:
    """Build a materialised table of reference histograms per `lang`, aggregated over its documents in one pass.

    Only prose-like texts are included and frequent duplicates count once, so the input need not be clean.
    If the duplicates table is too large to broadcast, the join shuffles the texts' counts and short words.
    A language that is null, or has fewer than `min_words` words, gets no reference.
    """
    words = F.col("words")
    lang = F.col("lang").cast("string")
    text = text_or_empty()
    special_chars = F.col("unusual")
    content_hash = F.xxhash64(text).alias("content")
    frequent_duplicates = stage_and_free_shuffle(
        documents.groupBy(content_hash, lang.alias("lang"))
        .agg(F.count("*").alias("copies"))
        .withColumn("all_copies", F.sum("copies").over(Window.partitionBy("content")))
        .filter(F.col("all_copies") >= _DUPLICATE_CAP)
        .drop("all_copies")
    )
    min_length = F.greatest(
        F.length(special_chars) / _MAX_UNUSUAL_SHARE,
        _count_class_chars(_SYMBOLS, special_chars) / _MAX_SYMBOL_SHARE,
    )
    is_diverse = F.size(F.array_distinct(words)) >= _MIN_DIVERSITY * F.sqrt(
        F.size(words)
    )
    class_counts = _character_counts(
        F.col("unusual"), _word_chars(words), F.size(words)
    )
    # Emit the join key from a generator so Spark cannot push the join down and shuffle the full texts.
    summary = F.inline(F.array(F.struct("content", class_counts.alias("classes"))))
    is_first_word = F.coalesce("place", F.lit(0)) == 0
    bin_cols = [f"class_{index}" for index in range(len(_CHARACTER_CLASSES) + 3)]
    # Duplicates contribute equally, so a sum over texts with the same copy count divides exactly by that count.
    deduplicated_sums = (
        F.sum(F.col(name) / F.coalesce("copies", F.lit(1))).alias(name)
        for name in ("count", *bin_cols)
    )
    word_stats = stage_and_free_shuffle(
        documents.filter(lang.isNotNull())
        .select(lang, content_hash, F.length(text).alias("length"), _parse_text(text))
        .filter((F.col("length") >= min_length) & is_diverse)
        .select("lang", F.filter(words, _is_short).alias("short"), summary)
        .join(frequent_duplicates, ["content", "lang"], "left")
        .select(
            "lang",
            "copies",
            "classes",
            F.posexplode_outer("short").alias("place", "word"),
        )
        .groupBy("lang", "word", "copies")
        .agg(
            F.count("*").alias("count"),
            *(
                F.sum(F.when(is_first_word, F.col("classes")[index])).alias(name)
                for index, name in enumerate(bin_cols)
            ),
        )
        .groupBy("lang", "word")
        .agg(*deduplicated_sums)
    )
    char_histograms = word_stats.groupBy("lang").agg(
        F.array(*map(F.sum, bin_cols)).alias("character_counts")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    common_words = (
        word_stats.filter(F.col("word").rlike(r"^[\p{L}\p{M}]+$"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= num_common_words)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias(
                "common"
            )
        )
    )
    total_words = F.col("character_counts")[0]
    return stage_and_free_shuffle(
        char_histograms.filter(total_words >= min_words)
        .join(common_words, "lang")
        .select(
            "lang",
            total_words.alias("words"),
            "character_counts",
            F.col("common.word").alias("common_words"),
            _with_remainder_bin(F.col("common.count"), total_words).alias(
                "word_counts"
            ),
        )
    )


def assess_quality(
    documents: DataFrame,
    references: DataFrame,
    rules: QualityRules = QualityRules(),
    num_top_languages: int = 8,
) -> DataFrame:
    """Add `RESULT_COLUMNS` to every row, replacing existing columns of the same name.

    word_chars counts characters in words, n_symbols characters in `#*$%&|<>`, n_dup_lines non-blank
    lines that duplicate an earlier one, and n_repeat_words words covered by repeated trigrams.
    base_failed flags short or repetitive texts, including null and empty ones. Their distances are
    null. Any other text is `kept` if its distances are within the thresholds in `rules`.

    Language labels can be wrong, so a text that does not match its labelled language may match any
    other. The `num_top_languages` largest are tried first, and the rest only if none of them matches.
    A text with a null language is treated as mislabelled. If its language has no reference, only the
    character distance is checked, since clean text need not share another language's vocabulary.
    With no references at all, the distance checks are skipped. Duplicate rows get the same result.
    """
    reference_lookup = references.select(
        "lang", F.struct("words", *references.drop("words").columns).alias("own")
    )
    refs_by_size = reference_lookup.agg(
        F.sort_array(F.collect_list("own"), asc=False)
    ).scalar()
    joined = pack_columns(documents, F.col("lang").cast("string").alias("lang")).join(
        reference_lookup, "lang", "left"
    )
    text = text_or_empty("row.text")
    words = F.col("words")
    word_count = F.col("n_words")
    metrics = {
        "n_words": F.size(words),
        "word_chars": _word_chars(words),
        "n_symbols": _count_class_chars(_SYMBOLS, F.col("unusual")),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(words, F.col("runs")),
    }
    metrics_struct = F.struct(
        *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )
    base_failed = (word_count < max(rules.min_words, 1)) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * word_count
    )
    nearest = F.when(
        ~F.col("base_failed"),
        _nearest_reference(F.col("own"), F.col("by_size"), num_top_languages, rules),
    )
    assessed = (
        joined.select("*", _parse_text(text))
        .withColumn("runs", _sorted_trigrams(words))
        .select("*", F.inline(F.array(metrics_struct)))
        .select("*", base_failed.alias("base_failed"), refs_by_size.alias("by_size"))
        .select("*", F.inline(F.array(nearest)))
        .withColumn(
            "kept",
            ~F.col("base_failed") & F.coalesce(F.col("strain") <= 1, F.lit(True)),
        )
    )
    return unpack_columns(assessed, *RESULT_COLUMNS)


def drop_low_quality(
    documents: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality` with only their original columns, regardless of name collisions."""
    packed = documents.select(F.struct("*").alias("document"), "text", "lang")
    return assess_quality(packed, references, rules).filter("kept").select("document.*")


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between histograms with the same bins. Neither may be all zeros."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        _normalise_counts(counts),
        _normalise_counts(other_counts),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return F.sqrt(F.greatest(_array_sum(terms), F.lit(0.0)))


def _nearest_reference(
    lang_ref: Column, refs_by_size: Column, num_top_languages: int, rules: QualityRules
) -> Column:
    """Return both distances to the best reference and their normalised deviation (`strain`), which passes up to 1."""
    words = F.col("words")
    word_count = F.col("n_words")
    is_reference_missing = F.col("lang").isNotNull() & lang_ref.isNull()
    top_refs = F.slice(refs_by_size, 1, num_top_languages)
    other_refs = F.slice(refs_by_size, num_top_languages + 1, F.size(refs_by_size))

    def compute_deviation(distance: Column, limit: float, noise: float) -> Column:
        return distance * distance / (limit * limit + noise / word_count)

    def with_deviation(distances: Column) -> Column:
        char_deviation = compute_deviation(
            distances[0], rules.character_distance, rules.character_noise
        )
        word_deviation = F.when(is_reference_missing, 0.0).otherwise(
            compute_deviation(distances[1], rules.word_distance, rules.word_noise)
        )
        total_deviation = (char_deviation + word_deviation).alias("strain")
        return F.struct(
            total_deviation,
            distances[0].alias("character_distance"),
            distances[1].alias("word_distance"),
        )

    def find_best_match(char_counts: Column) -> Column:
        def score_reference(reference: Column) -> Column:
            char_distance = jensen_shannon_distance(
                char_counts, reference.character_counts
            )
            word_distance = jensen_shannon_distance(
                _word_counts(words, reference.common_words), reference.word_counts
            )
            return bind_once(F.array(char_distance, word_distance), with_deviation)

        def fall_back_to(references: Column) -> Callable[[Column], Column]:
            nearest = F.array_min(F.transform(references, score_reference))
            return lambda best: F.when(best.strain <= 1, best).otherwise(
                F.least(best, nearest)
            )

        return bind_once(
            bind_once(
                F.when(lang_ref.isNotNull(), score_reference(lang_ref)),
                fall_back_to(top_refs),
            ),
            fall_back_to(other_refs),
        )

    return bind_once(
        _character_counts(F.col("unusual"), F.col("word_chars"), word_count),
        find_best_match,
    )


def _parse_text(text: Column) -> Column:
    """Extract the text's `words` and special characters (`unusual`), which are neither plain letters nor whitespace.

    This is a generator expression, so it is evaluated once per row regardless of later filters and projections.
    """
    stripped = F.regexp_replace(text, "[ abcdefghijklmnopqrstuvwxyz]+", "")
    special_chars = F.regexp_replace(stripped, rf"[\s{_PLAIN_LETTERS}]+", "")
    return F.inline(
        F.array(F.struct(words_of(text).alias("words"), special_chars.alias("unusual")))
    )


def _word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, ""))


def _is_short(word: Column) -> Column:
    return F.length(word) <= _COMMON_WORD_CHARS


def _count_class_chars(character_class: str, text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def _character_counts(
    special_chars: Column, word_chars: Column, word_count: Column
) -> Column:
    """Build a histogram of word breaks, plain letters, the named classes and all other characters."""
    class_counts = (
        _count_class_chars(char_class, special_chars)
        for char_class in _CHARACTER_CLASSES.values()
    )
    return _with_remainder_bin(
        F.array(word_count, word_chars - F.length(special_chars), *class_counts),
        word_count + word_chars,
    )


def _word_counts(words: Column, common_words: Column) -> Column:
    def count_matches(matches: Column) -> Column:
        return F.transform(
            common_words,
            lambda word: F.size(matches) - F.size(F.array_remove(matches, word)),
        )

    matches = F.filter(
        words, lambda word: _is_short(word) & F.array_contains(common_words, word)
    )
    return _with_remainder_bin(bind_once(matches, count_matches), F.size(words))


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind_once(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def _sorted_trigrams(words: Column) -> Column:
    """Encode each word trigram as an integer (hash in the high bits, position in the low) and sort in O(n log n)."""

    def encode_trigram(last_word: Column, pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(words[pos], words[pos + 1], last_word), 32) + pos

    return F.sort_array(F.transform(F.slice(words, 3, F.size(words)), encode_trigram))


def _count_repeated_words(words: Column, trigrams: Column) -> Column:
    """Count words in repeated trigrams. Only the few `_sorted_trigrams` that share a hash are re-sorted by text."""

    def decode_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("words"),
            pos.alias("at"),
        )

    candidates = F.sort_array(
        F.transform(
            _adjacent_duplicates(trigrams, lambda key: F.shiftright(key, 32)),
            decode_trigram,
        )
    )
    repeated = bind_once(
        candidates, lambda arr: _adjacent_duplicates(arr, lambda trigram: trigram.words)
    )
    positions = F.flatten(
        F.transform(
            repeated,
            lambda trigram: F.array(trigram.at, trigram.at + 1, trigram.at + 2),
        )
    )
    return F.size(F.array_distinct(positions))


def _adjacent_duplicates(
    sorted_values: Column, sort_key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose `sort_key` equals a neighbour's. The array must be sorted by that key."""

    def keys_match(index: Column, prev_index: Column) -> Column:
        return sort_key(F.get(sorted_values, index)) == sort_key(
            F.get(sorted_values, prev_index)
        )

    match_indices = F.filter(F.sequence(F.lit(1), F.size(sorted_values)), keys_match)
    indices = F.array_distinct(
        F.flatten(F.transform(match_indices, lambda index: F.array(index - 1, index)))
    )
    return F.transform(indices, lambda index: sorted_values[index])


def _with_remainder_bin(counts: Column, total: Column) -> Column:
    """Append a bin holding `total` minus the sum of the counts."""
    return bind_once(
        counts.cast("array<double>"),
        lambda bins: F.concat(bins, F.array(total - _array_sum(bins))),
    )


def _normalise_counts(counts: Column) -> Column:
    return bind_once(
        counts,
        lambda bins: bind_once(
            _array_sum(bins), lambda total: F.transform(bins, lambda x: x / total)
        ),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
