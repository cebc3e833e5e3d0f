"""Line-level quality filtering using only built-in column functions. Requires no shuffle.

Lines that fail a rule are removed; the segments of a hard-wrapped line are evaluated together. A
document is then rejected if too much of its text was removed, or if the original text is too short
or too repetitive.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    ltrim,
    regexp_count,
    regexp_extract_all,
    replace,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from demandkit.llm.columns import (
    WORD_PATTERN,
    let,
    pack_columns,
    unpack_columns,
    text_or_empty,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Sentence-ending punctuation in Latin, CJK, Arabic and Devanagari scripts.
SENTENCE_TERMINATORS = ".!?…。！？؟।"
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR_PATTERN = r"\||(?<= )[>»›·•/](?= )"
# Common phrases in website boilerplate.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
# Language-independent boilerplate patterns: copyright lines, button rows and trailing link arrows.
NOTICE_PATTERNS = (
    r"^\W{0,4}(?:©|(?:\(c\)|copyright)\W{0,3}(?:c\W{1,2})?\d{4})",
    r"(?:\[[^\[\]\d]{1,30}\]\s*){2}$",
    r"(?:→|>>)\s*$",
)
# Characters that may follow a sentence terminator.
CLOSING_MARKS = " \t\r\"')]’”»」"
LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules.

    A line is navigation if it has at least `min_separators` menu separators, on average at most
    `max_entry_chars` apart. It is boilerplate if it is no longer than `max_notice_chars` and
    matches one of `NOTICE_PATTERNS` or contains one of `phrases` (case-insensitive). It fails the
    punctuation rule if it has no sentence terminator, or if more than `max_noise_percent` of it is
    symbols or repeated exclamation and question marks.

    A line is considered hard-wrapped if it ends mid-sentence, its length including the next word
    is at least `min_wrap_chars`, and the next line is at most `wrap_slack_chars` longer than that.
    """

    min_separators: int = 2
    max_entry_chars: int = 30
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_chars: int = 200
    max_noise_percent: int = 10
    min_wrap_chars: int = 40
    wrap_slack_chars: int = 10
    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    max_loss_percent: int = 40


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add each document's cleaned text, its `kept` flag, and the underlying quality metrics.

    Metrics on the original text are n_words, word_chars, n_symbols, n_dup_lines (lines that contain
    a word and duplicate an earlier line) and n_repeat_words (words covered by repeated n-grams);
    base_failed flags text that is too short or too repetitive. The line rules produce clean_text,
    removed_chars and n_<rule>_lines, where a wrapped line counts once. A document is `kept` unless
    base_failed is set or too much text was removed. A metric exactly at its threshold passes.

    Lines without words are never removed, so a text with no failing lines is returned unchanged.
    Null text is treated as empty and rejected. Rows are evaluated independently, so duplicate rows
    are preserved and other columns are unrestricted. Output columns overwrite existing columns
    with the same names.
    """
    text = text_or_empty()
    metrics = struct(
        let(
            regexp_extract_all(text, lit(WORD_PATTERN), 0),
            lambda words: _compute_word_stats(words, rules),
        ).alias("words"),
        let(split(text, "\n"), lambda lines: _compute_line_stats(lines, rules)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        F.length(text).cast("long").alias("n_chars"),
    )
    # Use explode to evaluate the metrics once; a projection would be inlined into later filters.
    with_metrics = pack_columns(docs, figures=explode(array(metrics))).select(
        "row",
        "figures.words.*",
        "figures.lines.*",
        "figures.n_symbols",
        "figures.n_chars",
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    exceeds_max_loss = 100 * col("removed_chars") > rules.max_loss_percent * col(
        "n_chars"
    )
    return unpack_columns(
        with_metrics.withColumns(
            {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_max_loss}
        ),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "removed_chars",
        "clean_text",
    )


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule in `LINE_RULES` that the line fails, or null if it passes."""

    def count_matches(pattern: str) -> Column:
        return regexp_count(line, lit(pattern)).cast("long")

    def apply_rules(length: Column) -> Column:
        boilerplate_pattern = "|".join(
            [*NOTICE_PATTERNS, *(re.escape(phrase.lower()) for phrase in rules.phrases)]
        )
        normalised = replace(lower(line), lit("\n"), lit(" "))
        is_boilerplate = (length <= rules.max_notice_chars) & normalised.rlike(
            boilerplate_pattern
        )
        is_noisy = (
            100 * count_matches(f"{SYMBOL_PATTERN}|[!?](?=[!?])")
            > rules.max_noise_percent * length
        )
        fails_punctuation = ~line.rlike(f"[{SENTENCE_TERMINATORS}]") | is_noisy
        return (
            when(_is_navigation(line, length, rules), "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(fails_punctuation, "punctuation")
        )

    return when(line.rlike(WORD_PATTERN), let(F.length(line).cast("long"), apply_rules))


def _is_navigation(line: Column, length: Column, rules: QualityRules) -> Column:
    return let(
        regexp_count(line, lit(MENU_SEPARATOR_PATTERN)).cast("long"),
        lambda n: (n >= rules.min_separators)
        & (length <= (n + 1) * rules.max_entry_chars),
    )


def _unwrap_lines(lines: Column, rules: QualityRules) -> Column:
    """Merge the segments of each hard-wrapped line into one element, preserving the line breaks."""

    def classify_ending(line: Column, index: Column) -> Column:
        """Return the wrap kind and line length without and with the next word; null if no wrap."""
        next_line = get(lines, index + 1)
        length = F.length(line)
        extended_length = (
            length + 1 + F.length(substring_index(ltrim(next_line), " ", 1))
        )
        is_full = (
            (extended_length >= rules.min_wrap_chars)
            & line.rlike(WORD_PATTERN)
            & next_line.rlike(WORD_PATTERN)
        )
        is_full &= F.length(next_line) <= extended_length + rules.wrap_slack_chars
        ends_sentence = right(rtrim(line, lit(CLOSING_MARKS)), lit(1)).isin(
            *SENTENCE_TERMINATORS
        )
        # A sentence can end exactly at the wrap margin and be followed by only a sentence fragment.
        may_continue = ~ends_sentence | ~next_line.rlike(f"[{SENTENCE_TERMINATORS}|]")
        kind = when(ends_sentence, "tail").when(
            _is_navigation(line, length, rules), "menu"
        )
        fields = (
            kind.otherwise("wrapped").alias("kind"),
            length.alias("n"),
            extended_length.alias("reach"),
        )
        return when(may_continue & is_full, struct(*fields))

    def merge_if_wrapped(endings: Column) -> Column:
        wrap_width = array_max(
            F.filter(endings, lambda ending: ending.kind == "wrapped").getField("n")
        )
        return let(
            wrap_width,
            lambda width: when(width > 0, merge_lines(endings, width)).otherwise(lines),
        )

    def merge_lines(endings: Column, wrap_width: Column) -> Column:
        def is_line_start(index: Column) -> Column:
            prev = get(endings, index - 1)
            before_prev = get(endings, index - 2)
            # Treat a menu-like line as prose if it continues a preceding line of prose.
            is_menu = (prev.kind == "menu") & (
                coalesce(before_prev, prev).kind == "menu"
            )
            return (
                isnull(prev)
                | is_menu
                | ((prev.kind == "tail") & (prev.reach <= wrap_width))
            )

        def build_lines(starts: Column) -> Column:
            def join_segments(start: Column, index: Column) -> Column:
                stop = coalesce(get(starts, index + 1), size(lines))
                segments = transform(sequence(start, stop - 1), lambda i: lines[i])
                return array_join(segments, "\n")

            return transform(starts, join_segments)

        return let(
            F.filter(sequence(lit(0), size(lines) - 1), is_line_start), build_lines
        )

    return let(transform(lines, classify_ending), merge_if_wrapped)


def _compute_line_stats(lines: Column, rules: QualityRules) -> Column:
    def summarise(labelled_lines: Column) -> Column:
        def filter_by_rule(predicate) -> Column:
            return F.filter(labelled_lines, lambda line: predicate(line.rule)).getField(
                "line"
            )

        lines_with_words = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
        n_duplicates = let(
            lines_with_words, lambda arr: size(arr) - size(array_distinct(arr))
        )
        counts = {
            "n_dup_lines": n_duplicates,
            "removed_chars": F.length(array_join(filter_by_rule(isnotnull), "")),
        } | {
            f"n_{rule}_lines": size(filter_by_rule(lit(rule).eqNullSafe))
            for rule in LINE_RULES
        }
        return struct(
            array_join(filter_by_rule(isnull), "\n").alias("clean_text"),
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )

    def label_line(line: Column) -> Column:
        return struct(line.alias("line"), first_failed_rule(line, rules).alias("rule"))

    return let(transform(_unwrap_lines(lines, rules), label_line), summarise)


def _compute_word_stats(words: Column, rules: QualityRules) -> Column:
    ngram_size = rules.window_words

    def build_ngram(start: Column) -> Column:
        return concat_ws(" ", *(words[start + offset] for offset in range(ngram_size)))

    def count_repeated_words(ngrams: Column) -> Column:
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            _count_covered_positions(_duplicate_positions(ngrams), ngram_size)
        )

    ngrams = transform(sequence(lit(0), size(words) - ngram_size), build_ngram)
    metrics = {
        "n_words": size(words),
        "word_chars": F.length(array_join(words, "")),
        "n_repeat_words": when(
            size(words) > ngram_size, let(ngrams, count_repeated_words)
        ).otherwise(0),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def _duplicate_positions(values: Column) -> Column:
    """Return the sorted positions of all values that occur more than once."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_value, next_value = (
                get(sorted_entries, index + offset).getField("value")
                for offset in (-1, 1)
            )
            return entry.value.eqNullSafe(prev_value) | entry.value.eqNullSafe(
                next_value
            )

        return sort_array(F.filter(sorted_entries, is_duplicate).getField("at"))

    entries = transform(
        values, lambda value, index: struct(value.alias("value"), index.alias("at"))
    )
    return let(sort_array(entries), find_adjacent_duplicates)


def _count_covered_positions(starts: Column, width: int) -> Column:
    """Count the positions in the union of the windows that begin at the sorted `starts`."""

    def sum_coverage(sorted_starts: Column) -> Column:
        def count_new_positions(start: Column, index: Column) -> Column:
            return least(start - get(sorted_starts, index - 1), lit(width))

        return aggregate(
            transform(sorted_starts, count_new_positions),
            lit(0),
            lambda acc, n: acc + n,
        )

    return let(starts, sum_coverage)
