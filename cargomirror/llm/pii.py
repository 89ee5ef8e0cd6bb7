"""Detect and redact personal data (PII) with a semi-Markov conditional random field.

The model scores whole candidate spans by shape, digit count, check digit and context, and predicts
boundaries and entity kinds jointly. It also detects what the regex patterns miss, such as national phone numbers
and obfuscated addresses. Pattern matches are always retained, so the model cannot reduce their recall.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargomirror.llm.arrays import map_chunks
from cargomirror.llm.corpus import isolate_columns, restore_columns, text_or_empty
from cargomirror.llm.mixing import Adagrad, mix_parameters
from cargomirror.llm.pii_features import (
    FEATURE_BITS,
    MAX_TOKENS,
    TRIGGER,
    TokenRuns,
    find_candidate_regions,
    token_bounds,
)
from cargomirror.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from cargomirror.llm.semi_crf import PLAIN, Segments, decode_entities, loss_gradient

KINDS = (*PATTERN_KINDS, "ssn", "name", "address")

_LABELS = (None, *KINDS)
_CHUNK_BYTES = 1 << 19
_TRAINING_GROUPS = 4
_TRAINING_BATCH = 50

Span = tuple[str, int, int, bool]


def fit_pii_model(
    examples: DataFrame, max_examples: int = 50_000, epochs: int = 1
) -> np.ndarray:
    """Train on sentence-length ``(text, spans)`` rows, such as those from ``generate_examples``, and return the weights.

    Training runs for ``epochs`` epochs on the ``max_examples`` rows with the lowest hashes. Null texts are
    skipped. Spans the model cannot represent (unknown kind, too long or no trigger) are labelled as plain text.
    """
    sample_df = (
        examples.filter(F.col("text").isNotNull())
        .select("text", "spans", F.xxhash64("text", "spans").alias("draw"))
        .orderBy("draw")
        .limit(max_examples)
    )
    weights = np.zeros(((1 << FEATURE_BITS) + len(_LABELS), len(_LABELS)), np.float32)
    return mix_parameters(sample_df, _TRAINING_GROUPS, weights, _train_epoch, epochs)


def find_personal_data(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Add a ``personal_data`` column of ``(kind, start, end, by_pattern)`` spans, sorted by start, then ``KINDS`` order.

    Offsets are in code points, end exclusive. Spans may overlap, but model spans contained in a pattern match
    are dropped. Each row is processed independently on its full text, even if its id is null or duplicated.
    Null or empty text has no spans. Empty input produces empty output.
    """

    @F.arrow_udf(
        "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    )
    def detect_pii(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int32(),
                "end": pa.int32(),
                "by_pattern": pa.bool_(),
            }
        )
        return map_chunks(
            texts,
            lambda chunk: pa.array(find_spans(chunk, model), pa.list_(span_type)),
            _CHUNK_BYTES,
        )

    return restore_columns(
        isolate_columns(docs, personal_data=detect_pii(_valid_text())),
        docs,
        "personal_data",
    )


def redact_personal_data(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder with the first span's kind. Redaction can expose a number that
    adjacent text kept from matching, so the patterns are reapplied until none match. All other content,
    including null text, is unchanged.
    """

    def redact_chunk(texts: pa.Array) -> pa.Array:
        detections = zip(texts, find_spans(texts, model))
        return pa.array(
            [
                _redact_spans(text.as_py(), spans) if spans else None
                for text, spans in detections
            ],
            pa.string(),
        )

    @F.arrow_udf("string")
    def redact_pii(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, redact_chunk, _CHUNK_BYTES)

    return docs.withColumn("text", F.coalesce(redact_pii(_valid_text()), "text"))


def find_spans(texts: pa.Array, weights: np.ndarray) -> list[list[Span]]:
    """Return the PII spans in each text. ``texts`` must not contain nulls."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    candidate_rows = pc.indices_nonzero(pc.match_substring_regex(texts, TRIGGER))
    candidate_texts = dict(
        zip(candidate_rows.to_pylist(), texts.take(candidate_rows).to_pylist())
    )
    regions = [
        (row, bounds)
        for row, text in candidate_texts.items()
        for bounds in find_candidate_regions(text)
    ]
    if regions:
        runs = TokenRuns([(candidate_texts[row], bounds) for row, bounds in regions])
        starts, ends, labels = decode_entities(runs, weights)
        entities = (
            np.searchsorted(runs.starts, starts, "right") - 1,
            labels,
            runs.bounds[starts, 0],
            runs.bounds[ends - 1, 1],
        )
        for region_index, label, char_start, char_end in np.column_stack(
            entities
        ).tolist():
            spans[regions[region_index][0]].append(
                (_LABELS[label], char_start, char_end, False)
            )
    for row, text in candidate_texts.items():
        spans[row] = _combine_spans(
            [(*span, True) for span in find_pattern_spans(text)], spans[row]
        )
    return spans


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _combine_spans(pattern_spans: list[Span], model_spans: list[Span]) -> list[Span]:
    sorted_spans = sorted(pattern_spans + model_spans, key=lambda span: span[1])
    max_pattern_ends = accumulate(
        (end if by_pattern else 0 for _, _, end, by_pattern in sorted_spans), max
    )
    filtered_spans = [
        span
        for span, max_end in zip(sorted_spans, max_pattern_ends)
        if span[3] or span[2] > max_end
    ]
    return sorted(filtered_spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _redact_spans(text: str, spans: Sequence[tuple]) -> str:
    while spans:
        parts, cursor = [], 0
        for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
            if start >= cursor:
                parts.append(f"{text[cursor:start]}[{kind.upper()}]")
            cursor = max(cursor, end)
        text = "".join(parts) + text[cursor:]
        spans = find_pattern_spans(text)
    return text


def _train_epoch(group: pa.Table, weights: np.ndarray) -> np.ndarray:
    """Run one epoch of gradient descent over a group's examples."""
    optimizer = Adagrad(weights, rate=1.0, penalty=1e-3, damping=1.0)
    for batch in group.to_batches(_TRAINING_BATCH):
        runs = TokenRuns(
            [(text, token_bounds(text)) for text in batch["text"].to_pylist()]
        )
        optimizer.step(
            *loss_gradient(
                runs, annotated_segments(runs, batch["spans"].to_pylist()), weights
            )
        )
    return weights


def annotated_segments(
    runs: TokenRuns, annotations: list[list[dict] | None]
) -> Segments:
    """Convert each run's ``kind``, ``start`` and ``end`` annotations into labelled token segments."""
    segments = []
    for run_start, run_size, spans in zip(
        runs.starts.tolist(), runs.sizes.tolist(), annotations
    ):
        token_starts = runs.bounds[run_start : run_start + run_size, 0]
        entities = {}
        for span in spans or ():
            start, end = (
                run_start + np.searchsorted(token_starts, [span["start"], span["end"]])
            ).tolist()
            if (
                span["kind"] in KINDS
                and end - start <= MAX_TOKENS
                and runs.may_be_entity(start, end)
            ):
                entities[start] = end, _LABELS.index(span["kind"])
        start = run_start
        while start < run_start + run_size:
            segments.append((start, *entities.get(start, (start + 1, PLAIN))))
            start = segments[-1][1]
    return Segments(*np.array(segments, np.int64).reshape(-1, 3).T)
