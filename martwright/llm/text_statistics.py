"""Word, symbol and repetition counts for a text, computed using only built-in functions and no shuffle."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from martwright.llm.expressions import bind_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


def text_statistics(text: Column) -> Column:
    """Return a struct of text counts, all zero for null text.

    `word_chars` counts code points in words, `n_upper` the uppercase ones, and `n_non_letters` the non-letters.
    `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate an earlier line.
    `n_repeat_words` counts words covered by 8-grams that occur more than once, including the first occurrence.
    """
    text = coalesce(text, lit(""))
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_counts(words: Column, lines: Column, residual_chars: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(residual_chars, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": bind_once(
                _hash_word_windows(words), _count_words_in_repeats
            ),
            "n_lines": size(lines),
            "n_upper": regexp_count(residual_chars, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(residual_chars, lit(r"[^\p{L}\p{M}]")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    inputs = {
        "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
        "lines": non_blank_lines,
        # Remove the most common characters first so the slow Unicode class patterns have less to scan.
        "unusual": regexp_replace(text, r"[a-z\x20\x09-\x0D]+", ""),
    }
    input_struct = struct(*(expr.alias(name) for name, expr in inputs.items()))
    return bind_once(
        input_struct, lambda bound: build_counts(*(bound[name] for name in inputs))
    )


def _hash_word_windows(words: Column) -> Column:
    """Return a 64-bit hash of each word 8-gram, built up from 1-, 2- and 4-gram hashes."""

    def double_window(ngram_hashes: Column, length: int) -> Column:
        def combine_hashes(hashes: Column) -> Column:
            right_hashes = F.slice(hashes, length + 1, size(hashes))
            return transform(
                right_hashes,
                lambda right_hash, start: xxhash64(hashes[start], right_hash),
            )

        return bind_once(ngram_hashes, combine_hashes)

    return reduce(
        double_window, (1, 2, 4), transform(words, lambda word: xxhash64(word))
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes duplicates adjacent. Most texts have none, so a cheaper hash set check runs first.
    """

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(ordered, i - 1)["window"], get(ordered, i + 1)["window"]
            )

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    entries = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    count = bind_once(
        bind_once(sort_array(entries), find_duplicate_starts), count_covered_words
    )
    return when(size(array_distinct(windows)) < size(windows), count).otherwise(0)
