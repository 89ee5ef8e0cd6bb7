"""Rule-based quality filtering by distribution divergence, using only built-in Spark functions.

Prose in a given language has a characteristic distribution of character classes and common words. A document
is rejected when its histograms are far from every language reference, measured by Jensen-Shannon distance.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargomirror.llm.corpus import isolate_columns, restore_columns, text_or_empty
from cargomirror.llm.expressions import (
    array_sum,
    with_non_inlined_columns,
    regex_matches,
)
from cargomirror.operators.ordering import get_first_n_per_key

OTHER_LANGUAGES = "und"
REPEAT_WINDOW = 5

# In Java regexes, \S matches anything except the space and code points 9 to 13.
_WORD = r"\S+"
# Lowercase letters, letters of caseless scripts, and combining marks.
_PLAIN_LETTER = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]"
# Character histogram bins, in order: plain letters, whitespace, these classes, and everything else.
_RARE_CLASSES = {
    "symbol": "#*$%&|<>",
    "upper": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "stop": ".,;:",
}
_BLANK_BIN = 1
_SYMBOL_BIN = 2
_CLASS_BINS = len(_RARE_CLASSES) + 3
# Proportions are quantised to this many steps to bound the memory used by an exact median.
_SHARE_STEPS = 2_000
# Offsets of the bigrams that, together with the first bigram, cover a whole window.
_LATER_PAIRS = (*range(2, REPEAT_WINDOW - 2, 2), REPEAT_WINDOW - 2)
# The window's position is packed into these low bits of its hash.
_POSITION_MASK = 2**31 - 1

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for a language. The last bin of ``word_shares`` covers words not in ``common_words``."""

    language: str
    class_shares: tuple[float, ...]
    common_words: tuple[str, ...]
    word_shares: tuple[float, ...]


@dataclass(frozen=True)
class DistanceLimit:
    """The maximum distance, from 0 to 1, between a histogram of n items and a reference.

    Sampling noise adds a squared distance proportional to 1 / n, so ``noise`` / n is added to the squared limit.
    Histograms with fewer than ``min_items`` items are not checked.
    """

    distance: float
    noise: float
    min_items: int

    def excess(self, distance: Column, n_items: Column) -> Column:
        """Return the ratio of ``distance`` to the noise-adjusted limit, or null if there are too few items."""
        return F.when(
            n_items >= max(self.min_items, 1),
            distance / F.sqrt(self.distance**2 + self.noise / n_items),
        )


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    classes: DistanceLimit = DistanceLimit(distance=0.15, noise=10.0, min_items=100)
    words: DistanceLimit = DistanceLimit(distance=0.2, noise=6.0, min_items=50)


def fit_references(
    docs: DataFrame, common_words: int = 16, own_references: int = 64
) -> list[LanguageReference]:
    """Fit one reference per ``lang`` from all documents.

    The ``own_references`` most frequent languages each get a reference; all others, including null, share one.
    Character class proportions are medians across documents, so they are robust to outliers. Common words are the
    most frequent plain-letter words, with ties broken lexicographically. Texts without words are ignored.
    """
    nonblank_docs = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).filter(F.col("text").rlike(_WORD))
    lang_counts = (
        docs.groupBy(F.col("lang").cast("string").alias("lang"))
        .count()
        .orderBy(F.desc("count"), "lang")
    )
    top_langs = [
        row.lang for row in lang_counts.filter("lang IS NOT NULL").take(own_references)
    ]
    nonblank_docs = nonblank_docs.withColumn(
        "lang",
        F.when(F.col("lang").isin(top_langs), F.col("lang")).otherwise(OTHER_LANGUAGES),
    )

    quantised_shares = [
        F.round(F.col("classes")[i] / F.col("n_chars") * _SHARE_STEPS)
        for i in range(_CLASS_BINS)
    ]
    medians = dict(
        _with_char_classes(nonblank_docs)
        .groupBy("lang")
        .agg(F.array(*map(F.median, quantised_shares)))
        .collect()
    )

    counts = (
        nonblank_docs.select(
            "lang", F.explode(regex_matches("text", _WORD)).alias("word")
        )
        .groupBy("lang", "word")
        .count()
    )
    # Also roll each count up into a per-language total, keyed by a null word, which always ranks first.
    rollup_keys = F.array(
        F.lit(None),
        F.when(F.col("word").rlike(rf"\A{_PLAIN_LETTER}+\z"), F.col("word")),
    )
    counts = counts.select(
        "lang", F.explode(F.array_distinct(rollup_keys)).alias("word"), "count"
    )
    counts = counts.groupBy("lang", "word").agg(F.sum("count").alias("uses"))
    top_rows = get_first_n_per_key(
        counts, "lang", [F.desc("uses"), "word"], common_words + 1, "place"
    ).collect()

    references = []
    for language, class_medians in sorted(medians.items()):
        total_row, *word_rows = sorted(
            (row for row in top_rows if row.lang == language), key=lambda row: row.place
        )
        word_counts = [row.uses for row in word_rows]
        words = tuple(row.word for row in word_rows)
        word_shares = _normalise_counts(
            [*word_counts, total_row.uses - sum(word_counts)]
        )
        references.append(
            LanguageReference(
                language, _normalise_counts(class_medians), words, word_shares
            )
        )
    return references


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document. Needs no shuffle, so it also works on a stream.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words inside a five-word window that occurs more than once in the text.
    - ``base_failed``: too few words, or too many repeated words.
    - ``nearest_language``, ``class_distance`` and ``word_distance``: the best-matching reference. The
      ``lang`` column is not read, so a missing or wrong label does not affect the result.

    Each row is evaluated on its own full text, even if its id is null or duplicated. A null or empty text has
    no words and null distances, and fails. Without references, only the base rules apply. Ties between references
    are broken by language name. Empty input produces empty output.
    """
    df = _with_char_classes(isolate_columns(docs, text=text_or_empty()))
    df = with_non_inlined_columns(
        df,
        words=regex_matches("text", _WORD),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)),
    )
    df = with_non_inlined_columns(
        _with_repeat_word_count(df),
        n_words=F.size("words").cast("long"),
        word_chars=(F.col("n_chars") - F.col("classes")[_BLANK_BIN]).cast("long"),
        n_symbols=F.col("classes")[_SYMBOL_BIN].cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
    )
    vocabulary = sorted(
        {word for reference in references for word in reference.common_words}
    )
    df = _with_nearest_reference(
        _with_vocabulary_counts(df, vocabulary), references, thresholds
    )
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    df = df.withColumn(
        "base_failed", (F.col("n_words") < thresholds.min_words) | is_repetitive
    )
    df = df.withColumn("kept", ~F.col("base_failed") & (F.zeroifnull("excess") <= 1))
    return restore_columns(
        df,
        docs,
        *MEASURES,
        "base_failed",
        "kept",
        "nearest_language",
        "class_distance",
        "word_distance",
    )


def jensen_shannon_distance(
    counts: Column, total: Column, expected_shares: Column
) -> Column:
    """Return the Jensen-Shannon distance, from 0 to 1, between ``counts`` / ``total`` and ``expected_shares``."""

    def bin_divergence(count: Column, expected: Column) -> Column:
        observed = count / total
        terms = [
            F.when(p > 0, p * F.log2(2 * p / (observed + expected))).otherwise(0.0)
            for p in (observed, expected)
        ]
        return (terms[0] + terms[1]) / 2

    divergence = array_sum(
        F.zip_with(counts, expected_shares, bin_divergence), "double"
    )
    return F.when(total > 0, F.sqrt(F.greatest(divergence, F.lit(0.0))))


def _normalise_counts(counts: Sequence[float]) -> tuple[float, ...]:
    return tuple(
        count / sum(counts) if any(counts) else 1 / len(counts) for count in counts
    )


def _with_char_classes(df: DataFrame) -> DataFrame:
    """Add ``n_chars`` and the ``classes`` histogram. Plain letters and spaces are stripped once, before counting."""
    # Java regexes use a lookup table for explicitly listed characters, but test ranges and categories one by one.
    stripped_text = F.regexp_replace("text", f"[ {ascii_lowercase}]+", "")
    df = with_non_inlined_columns(
        df,
        n_chars=F.length("text"),
        rest=F.regexp_replace(stripped_text, f"{_PLAIN_LETTER}+", ""),
    )
    rare_counts = [
        F.length(F.regexp_replace("rest", f"[^{chars}]+", ""))
        for chars in _RARE_CLASSES.values()
    ]
    df = with_non_inlined_columns(
        df,
        spaces=F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" "))),
        breaks=F.length(F.regexp_replace("rest", _WORD, "")),
        rare=F.array(*rare_counts),
    )
    n_letters = F.col("n_chars") - F.col("spaces") - F.length("rest")
    n_other = F.length("rest") - F.col("breaks") - array_sum(F.col("rare"), "int")
    return with_non_inlined_columns(
        df,
        classes=F.concat(
            F.array(n_letters, F.col("spaces") + F.col("breaks")),
            "rare",
            F.array(n_other),
        ),
    )


def _with_repeat_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``. Within each text, only windows with matching hashes are materialised and compared."""

    def find_duplicates(array_col: str, key: Callable[[Column], Column]) -> Column:
        """Return the entries of a sorted array that have the same key as an adjacent entry."""
        return F.filter(
            array_col,
            lambda entry, i: (key(entry) == key(F.get(array_col, i - 1)))
            | (key(entry) == key(F.get(array_col, i + 1))),
        )

    def materialise_window(packed_hash: Column) -> Column:
        start = packed_hash.bitwiseAND(_POSITION_MASK).cast("int")
        words = [F.get("words", start + offset) for offset in range(REPEAT_WINDOW)]
        return F.struct(F.concat_ws(" ", *words).alias("words"), start.alias("at"))

    def hash_bigram(word: Column, i: Column) -> Column:
        return F.xxhash64(word, F.get("words", i + 1))

    def hash_window(bigram_hash: Column, i: Column) -> Column:
        return F.xxhash64(
            bigram_hash, *[F.get("pairs", i + offset) for offset in _LATER_PAIRS]
        )

    n_windows = F.greatest(F.size("words") - REPEAT_WINDOW + 1, F.lit(0))
    df = with_non_inlined_columns(df, pairs=F.transform("words", hash_bigram))
    df = with_non_inlined_columns(
        df, hashes=F.slice(F.transform("pairs", hash_window), 1, n_windows)
    )
    hashes = F.col("hashes")
    packed_hashes = F.transform(
        hashes, lambda value, i: value.bitwiseAND(~_POSITION_MASK).bitwiseOR(i)
    )
    df = with_non_inlined_columns(
        df,
        by_hash=F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            F.sort_array(packed_hashes),
        ),
    )
    candidates = find_duplicates(
        "by_hash", lambda entry: entry.bitwiseOR(_POSITION_MASK)
    )
    df = with_non_inlined_columns(
        df, windows=F.sort_array(F.transform(candidates, materialise_window))
    )
    df = with_non_inlined_columns(
        df,
        repeated=F.sort_array(
            find_duplicates("windows", lambda window: window["words"])["at"]
        ),
    )
    newly_covered = F.transform(
        "repeated",
        lambda start, i: F.least(
            start - F.get("repeated", i - 1), F.lit(REPEAT_WINDOW)
        ),
    )
    return with_non_inlined_columns(
        df, n_repeat_words=F.coalesce(array_sum(newly_covered), F.lit(0))
    )


def _with_vocabulary_counts(df: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Add the word count map ``uses``. Only vocabulary words in the text are counted, so extra languages are cheap."""
    df = with_non_inlined_columns(
        df, common=F.filter("words", lambda word: word.isin(vocabulary))
    )
    word_counts = F.transform(
        F.array_distinct("common"),
        lambda word: F.struct(
            word, F.size("common") - F.size(F.array_remove("common", word))
        ),
    )
    return with_non_inlined_columns(df, uses=F.map_from_entries(word_counts))


def _with_nearest_reference(
    df: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds,
) -> DataFrame:
    """Add the distances to the nearest reference, and ``excess``: the larger non-null distance-to-limit ratio."""

    def compute_distances(reference: Column) -> Column:
        word_counts = F.transform(
            reference["words"], lambda word: F.coalesce(F.col("uses")[word], F.lit(0))
        )
        word_distance = F.transform(
            F.array(word_counts),
            lambda counts: jensen_shannon_distance(
                F.array_append(
                    counts, F.col("n_words").cast("int") - array_sum(counts, "int")
                ),
                F.col("n_words"),
                reference["word_shares"],
            ),
        )[0]
        class_distance = jensen_shannon_distance(
            F.col("classes"), F.col("n_chars"), reference["class_shares"]
        )
        return F.struct(
            word_distance.alias("word_distance"),
            class_distance.alias("class_distance"),
            reference["language"].alias("nearest_language"),
        )

    def add_sort_key(fit: Column) -> Column:
        excess = F.greatest(
            thresholds.classes.excess(fit["class_distance"], F.col("n_chars")),
            thresholds.words.excess(fit["word_distance"], F.col("n_words")),
        )
        return F.struct(excess.alias("excess"), fit.alias("fit"))

    ref_structs = [
        F.struct(
            F.lit(r.language),
            *[
                F.lit(list(values))
                for values in (r.class_shares, r.common_words, r.word_shares)
            ],
        )
        for r in references
    ]
    fields = "language: string, class_shares: array<double>, words: array<string>, word_shares: array<double>"
    fits = F.transform(
        F.transform(
            F.array(*ref_structs).cast(f"array<struct<{fields}>>"), compute_distances
        ),
        add_sort_key,
    )
    return with_non_inlined_columns(
        df, best=F.when(F.col("n_words") > 0, F.array_min(fits))
    ).select("*", "best.excess", "best.fit.*")
