"""Per-text length and repetition metrics, as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortline.llm.frames import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _repeated_window_positions(ranked: Column) -> Column:
    """Return the sorted positions of duplicate windows, given a sorted array of (hash, place) structs."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return (F.get(ranked, i - 1).hash == window.hash) | (
            F.get(ranked, i + 1).hash == window.hash
        )

    return F.sort_array(F.filter(ranked, is_duplicate).place)


def _count_covered_words(places: Column) -> Column:
    """Count the words covered by the windows at the given sorted positions.

    Each window contributes its words up to the start of the next one. For the last window that
    distance is null, which ``least`` ignores.
    """
    word_counts = F.transform(
        places, lambda pos, i: F.least(F.get(places, i + 1) - pos, F.lit(REPEAT_WINDOW))
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    def count_from_hashes(hashes: Column) -> Column:
        windows = F.transform(
            hashes, lambda value, pos: F.struct(value.alias("hash"), pos.alias("place"))
        )
        return F.when(
            _count_duplicates(hashes) > 0,
            let(
                let(F.sort_array(windows), _repeated_window_positions),
                _count_covered_words,
            ),
        )

    positions = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    hashes = F.transform(
        positions,
        lambda pos: F.xxhash64(
            *[F.get(words, pos + offset) for offset in range(REPEAT_WINDOW)]
        ),
    )
    return F.coalesce(
        F.when(F.size(words) > REPEAT_WINDOW, let(hashes, count_from_hashes)), F.lit(0)
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts for a non-null text, splitting words on ASCII whitespace.

    The fields are ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``, the
    characters matching ``SYMBOL_PATTERN``; ``n_dup_lines``, the non-blank lines that duplicate an
    earlier line; and ``n_repeat_words``, the words covered by 5-grams that occur more than once.
    """
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(non_blank_lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_metrics)
