"""Detection of benchmark contamination in training text, using only built-in Spark functions.

The hashes of all benchmark windows (word n-grams) are broadcast, and every document window is probed
against them map-side. Only hash matches are materialised and compared with the benchmark word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargomirror.llm.corpus import (
    document_key,
    isolate_columns,
    restore_columns,
    text_or_empty,
)
from cargomirror.llm.expressions import (
    with_non_inlined_columns,
    indices,
    lower_ascii,
    regex_matches,
    total_span_length,
)
from cargomirror.scratch import checkpoint_reliably

WINDOW_WORDS = 10

# Broadcast threshold for benchmark windows, sent as fixed-size hashes. Larger benchmarks use a shuffle join.
MAX_BROADCAST_WINDOWS = 4_000_000
# Broadcast threshold for the keys of contaminated documents, which are two longs each.
MAX_BROADCAST_KEYS = 500_000

# Words are separated by non-alphanumeric ASCII characters. They are listed individually because Java's
# regex engine uses a lookup table for literal characters but tests ranges one by one.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    largest_broadcast: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Annotate each document with its overlap with the ``(item_id, text)`` rows of ``benchmark``.

    A window is ``width`` consecutive words of an item, or the whole item if shorter. Matching ignores ASCII case.
    Adds ``n_words``, ``hit_spans`` (maximal runs of matched words, zero-based and end-exclusive), ``n_hit``
    (number of matched words), ``item_ids`` (distinct, as sorted strings) and ``contaminated``.

    Each row is evaluated on its own full text, even if its id is null or duplicated. Null or empty text in
    either input has no words. An item with a null id still matches but is omitted from ``item_ids``. An empty
    benchmark flags no documents, and empty ``docs`` produce an empty result.
    """
    df = isolate_columns(
        docs,
        key=document_key(),
        n_words=F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long"),
    )
    annotated_df = df.join(
        _aggregate_hits(docs, benchmark, width, largest_broadcast), "key", "left"
    ).withColumns(
        {
            "contaminated": F.col("hit_spans").isNotNull(),
            "n_hit": F.coalesce(total_span_length("hit_spans"), F.lit(0)),
            "hit_spans": F.coalesce("hit_spans", F.array()),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )
    return restore_columns(
        annotated_df, docs, "n_words", "hit_spans", "n_hit", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    largest_broadcast: int = MAX_BROADCAST_WINDOWS,
    largest_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the others unchanged.

    Contaminated keys are counted first. Up to ``largest_broadcast_keys`` are broadcast to avoid shuffling text.
    """
    keys = checkpoint_reliably(
        _find_window_matches(docs, benchmark, width, largest_broadcast)
        .select("key")
        .distinct()
    )
    if keys.count() <= largest_broadcast_keys:
        keys = F.broadcast(keys)
    return restore_columns(
        isolate_columns(docs, key=document_key()).join(keys, "key", "left_anti"), docs
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    largest_broadcast: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Add ``kept_text``: the text with matched words and their trailing separators removed."""
    df = isolate_columns(docs, key=document_key(), text=F.col("text"))
    df = df.join(
        _aggregate_hits(docs, benchmark, width, largest_broadcast), "key", "left"
    )
    # Piece 0 is the text before the first word, and piece n + 1 is word n with its trailing separators.
    word_start_regex = f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])"
    pieces = F.when(
        F.col("hit_spans").isNotNull(),
        F.split(F.concat(F.lit(" "), "text"), word_start_regex),
    )
    between_hits = F.zip_with(
        F.array_prepend(F.col("hit_spans.end"), -1),
        F.array_append(F.col("hit_spans.start"), F.size("pieces")),
        lambda start, end: F.slice("pieces", start + 2, end - start),
    )
    kept_text = F.coalesce(
        F.substr(F.array_join(F.flatten(between_hits), ""), F.lit(2)), "text"
    )
    return restore_columns(
        with_non_inlined_columns(df, pieces=pieces).withColumn("kept_text", kept_text),
        docs,
        "kept_text",
    )


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return ``(window, item_ids)`` for each distinct window, where ``window`` is an array of normalised words."""
    if width < 1:
        raise ValueError("a window needs at least one word")
    items = with_non_inlined_columns(
        benchmark.select("item_id", "text"), words=_normalised_words()
    ).filter(F.size("words") > 0)
    starts = indices(F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = F.transform(starts, lambda start: F.slice("words", start + 1, width))
    return (
        items.select("item_id", F.explode(windows).alias("window"))
        .groupBy("window")
        .agg(
            F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias(
                "item_ids"
            )
        )
    )


def _normalised_words() -> Column:
    return regex_matches(lower_ascii(text_or_empty()), _WORD)


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, width: int, largest_broadcast: int
) -> DataFrame:
    """Return ``(window, key, start, item_ids)`` for every exact match of a benchmark window in a document."""
    windows = checkpoint_reliably(benchmark_windows(benchmark, width))
    return _find_candidates(docs, windows, largest_broadcast).join(windows, "window")


def _aggregate_hits(
    docs: DataFrame, benchmark: DataFrame, width: int, largest_broadcast: int
) -> DataFrame:
    """Return ``(key, hit_spans, item_ids)`` for each contaminated document."""
    matches = _find_window_matches(docs, benchmark, width, largest_broadcast)
    document_hits = matches.groupBy("key").agg(
        F.collect_set(
            F.struct("start", (F.col("start") + F.size("window") - 1).alias("last"))
        ).alias("found"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    hit_positions = F.flatten(
        F.transform("found", lambda window: F.sequence(window["start"], window["last"]))
    )
    document_hits = with_non_inlined_columns(
        document_hits, hit=F.sort_array(F.array_distinct(hit_positions))
    )
    spans = F.zip_with(
        F.filter(
            "hit", lambda position, i: ~F.get("hit", i - 1).eqNullSafe(position - 1)
        ),
        F.filter(
            "hit", lambda position, i: ~F.get("hit", i + 1).eqNullSafe(position + 1)
        ),
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return document_hits.select("key", spans.alias("hit_spans"), "item_ids")


def _find_candidates(
    docs: DataFrame, windows: DataFrame, largest_broadcast: int
) -> DataFrame:
    """Return ``(key, start, window)`` for document positions that may match a benchmark window."""
    num_windows, widths = windows.agg(
        F.count("*"), F.collect_set(F.size("window"))
    ).first()
    tokens = with_non_inlined_columns(
        docs.select("doc_id", "text"), key=document_key(), words=_normalised_words()
    ).select("key", "words", F.posexplode("words").alias("start", "word"))
    window = F.slice("words", F.col("start") + 1, F.col("width")).alias("window")
    if num_windows > largest_broadcast:
        return tokens.withColumn("width", F.explode(F.lit(widths))).select(
            "key", "start", window
        )

    # For each word, try only the widths of windows that start with it. Neither broadcast exceeds `num_windows` rows.
    first_words = windows.select(
        F.xxhash64(F.get("window", 0)).alias("opener"), F.size("window").alias("width")
    )
    hashes = windows.select(F.xxhash64("window").alias("hash"))
    return (
        tokens.join(
            F.broadcast(first_words.distinct()), F.xxhash64("word") == F.col("opener")
        )
        .select("key", "start", window)
        .join(F.broadcast(hashes), F.xxhash64("window") == F.col("hash"), "left_semi")
    )
