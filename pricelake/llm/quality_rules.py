"""Rule-based quality filtering, with thresholds compiled into a single projection of built-in functions.

The signals and most thresholds follow Rae et al., "Scaling Language Models" (2021). No shuffle is required.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from pricelake.functions.evaluation import evaluate_once, let
from pricelake.llm.frames import (
    WORD_PATTERN,
    wrap_rows,
    null_to_empty,
    record,
    unwrap_rows,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_STEPS = (1, 2, 4)
REPEAT_WINDOW = 1 + sum(_WINDOW_STEPS)

# The most common function words in each language.
STOP_WORDS = {
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    "en": "a and are as be by for have in is it of on that the this to was with".split(),
    "es": "al con de del el en es la las los no para por que se su un una y".split(),
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une".split(),
}

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds for a count or ratio. A null signal never violates a threshold."""

    signal: str
    low: float = float("-inf")
    high: float = float("inf")

    def broken(self, counts: Column) -> Column:
        """Return whether the signal computed from `counts` is out of bounds."""
        ratio = RATIOS.get(self.signal)
        value = (
            try_divide(*(counts[name] for name in ratio))
            if ratio
            else counts[self.signal]
        )
        return ~value.between(self.low, self.high)


THRESHOLDS = (
    Threshold("n_words", low=20),
    Threshold("mean_word_length", low=3, high=12),
    Threshold("symbol_ratio", high=0.1),
    Threshold("capital_ratio", high=0.4),
    Threshold("stop_word_ratio", low=0.02),
    Threshold("repeat_word_ratio", high=0.3),
    Threshold("dup_line_ratio", high=0.5),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
    text_col: str = "text",
    lang_col: str | None = "lang",
) -> DataFrame:
    """Add each document's text counts, the signals that violate a threshold (`broken`), and a pass flag (`kept`).

    A word is a run of characters other than ASCII whitespace. Lines without a word are ignored.

    - `n_words`, `word_chars`: word count and total code points in words.
    - `n_symbols`, `n_capitals`: characters matching `SYMBOL_PATTERN`, and uppercase letters.
    - `n_stop_words`: words in any language's stop word list, since the language label may be wrong or null. Null,
      and therefore not checked, if the document's language has no list.
    - `n_repeat_words`: words covered by 8-grams that occur more than once in the text, including the first occurrence.
    - `n_lines`, `n_dup_lines`, `n_bullet_lines`, `n_ellipsis_lines`: total lines, and lines that duplicate an earlier
      line, start with a bullet, or end in an ellipsis.

    Each row is evaluated independently on its full text, so ids may be null or duplicated. Null text is treated as
    empty: its counts are 0 and its ratios null. Empty input returns an empty DataFrame. Output columns replace input
    columns of the same name.
    """
    lang = col(lang_col) if lang_col else lit(None)
    use_stop_words = lang.isNull() | lang.isin(*stop_words)
    counts = _compute_text_counts(
        null_to_empty(text_col),
        sorted(set().union(*stop_words.values())),
        use_stop_words,
    )
    with_counts = wrap_rows(docs, counts=evaluate_once(counts))
    counts = col("counts")
    checks = array(
        *(when(threshold.broken(counts), threshold.signal) for threshold in thresholds)
    )
    violations = array_compact(checks.cast("array<string>"))
    count_cols = {
        name: counts[name].cast("long")
        for name in with_counts.schema["counts"].dataType.names
    }
    return unwrap_rows(
        with_counts, **count_cols, broken=violations, kept=size(violations) == 0
    )


def _compute_text_counts(
    text: Column, stop_words: Sequence[str], use_stop_words: Column
) -> Column:
    def is_stop_word(word: Column) -> Column:
        variants = [
            stop_word + suffix for stop_word in stop_words for suffix in ("", ",", ".")
        ]
        return (F.length(word) <= max(map(len, variants), default=0)) & lower(
            word
        ).isin(variants)

    def build_counts(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        return record(
            n_words=size(words),
            word_chars=F.length(concat_ws("", words)),
            n_symbols=regexp_count(text, lit(SYMBOL_PATTERN)),
            n_capitals=regexp_count(text, lit(r"\p{Lu}")),
            n_stop_words=when(use_stop_words, size(F.filter(words, is_stop_word))),
            n_repeat_words=_words_in_repeated_windows(words),
            n_lines=size(lines),
            n_dup_lines=size(lines) - size(array_distinct(lines)),
            n_bullet_lines=size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            n_ellipsis_lines=size(F.filter(lines, _ends_in_ellipsis)),
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        record(words=regexp_extract_all(text, lit(WORD_PATTERN), 0), lines=lines),
        build_counts,
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return let(
        rtrim(line, lit(" \t\r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count words in duplicate n-grams. A hash check rules out most texts; the rest have their n-grams sorted."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram["window"] == prev_ngram["window"]) | (
                ngram["window"] == next_ngram["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def double_hash_window(hashes: Column, width: int) -> Column:
        def combine_hashes(half_hashes: Column) -> Column:
            halves = (
                F.slice(half_hashes, start, size(half_hashes) - width)
                for start in (1, 1 + width)
            )
            return zip_with(*halves, lambda left, right: xxhash64(left, right))

        return let(hashes, combine_hashes)

    ngram_hashes = reduce(
        double_hash_window, _WINDOW_STEPS, transform(words, lambda word: xxhash64(word))
    )
    num_ngrams = size(words) - (REPEAT_WINDOW - 1)
    ngrams = transform(
        sequence(lit(1), num_ngrams),
        lambda start: record(
            window=concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)), start=start
        ),
    )
    all_distinct = size(array_distinct(ngram_hashes)) == num_ngrams
    return (
        when(num_ngrams < 2, 0)
        .when(all_distinct, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )
