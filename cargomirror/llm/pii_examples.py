"""Generate synthetic annotated sentences to train the PII model when no labelled data is available.

All names and numbers are random. Non-PII numbers and codes are mixed in as negative examples, so the model
learns what not to flag. Add real annotated rows to adapt the model to a corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cargomirror.llm.pii_features import TITLES
from cargomirror.llm.pii_patterns import luhn_sum

EXAMPLE_COLUMNS = "text string, spans array<struct<kind: string, start: int, end: int>>"

# In a template, # is a random digit, and a name in braces is filled in by `_sample_placeholder`.
_CARD_TEMPLATES = (
    "#" * 16,
    "#" * 15,
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
)
_ENTITY_TEMPLATES = {
    "email": (
        "{user}@{host}.{tld}",
        "{user}@{host}.{word}.{tld}",
        "{user} [at] {word} [dot] {tld}",
        "{user} (at) {word} (dot) {tld}",
        "{user}[at]{host}.{tld}",
        "{user}(at){host}.{tld}",
    ),
    "ip": ("{byte}.{byte}.{byte}.{byte}", "{byte}[.]{byte}[.]{byte}[.]{byte}"),
    "card": _CARD_TEMPLATES,
    "phone": (
        "+# (###) ###-####",
        "+# ### ### ####",
        "+#-###-###-####",
        "+## ## #### ####",
        "+## # ## ## ## ##",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ),
    "ssn": ("###-##-####",),
    "name": (
        "{title}. {Word}",
        "{title} {Word}",
        "{title}. {Word} {Word}",
        "{title} {Word} {Word}",
    ),
    "address": ("{number} {Word} {street}", "{number} {Word} {Word} {street}"),
}
_NON_PII_TEMPLATES = (
    *(
        "{number}",
        "#.#",
        "{Word} #.#",
        "v#.##.#",
        "#.#.#",
        "{byte}.{byte}.####.{byte}",
        "#.#.#.#.#",
        "9##.{byte}.#.#",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "##:##:##",
        "####-####",
        "###-###",
        "({number})",
    ),
    *(
        "${number}.##",
        "#,###,###",
        "##%",
        "{number} {number} {number}",
        "{number} {Word} {Word}",
        "{number} {Word}",
    ),
    *(
        "{hex}",
        '{word} = "{hex}"',
        "{word}={hex}",
        "{code}",
        "{word}{number}",
        "@{word}",
        "{word} @ {number}",
    ),
    *(
        "###-#-####-####-#",
        "#" * 10,
        "#" * 8,
        "#" * 22,
        "{title} {word}",
        "{word}.{tld}/{number}",
        "#.######",
    ),
)
_PLACEHOLDER_CHOICES = {
    "user": (
        "{word}",
        "{word}.{word}",
        "{word}{number}",
        "{word}.{number}",
        "{word}_{word}",
        "{Word}.{Word}",
    ),
    "host": ("{word}", "{word}#", "{word}-{word}"),
    "tld": ("com", "org", "net", "edu", "de", "fr", "es", "io"),
    "number": ("#", "##", "###", "####"),
    "title": TITLES,
    "street": ("Street", "Road", "Avenue", "Lane", "Drive", "Boulevard"),
    "filler": (*["{word}"] * 8, "{Word}", "{Word}", "{WORD}", "at", "the", "|"),
    "after": (
        *[" "] * 10,
        ", ",
        ". ",
        ".\n",
        "\n",
        ": ",
        "; ",
        "!! ",
        "? ",
        "** ",
        ") ",
        " (",
        " - ",
    ),
}
_RANDOM_STRING_SPECS = {
    "word": (ascii_lowercase, 1, 9),
    "hex": (digits + "abcdef", 8, 40),
    "code": (digits + ascii_uppercase, 6, 20),
}


def generate_examples(
    spark: SparkSession, n_examples: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` rows of ``(text, spans)``. The output is deterministic for a given ``seed``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
        )
        for batch in batches:
            texts, spans = zip(
                *(
                    _generate_example(Random(f"{seed}/{row_id}"))
                    for row_id in batch["id"].to_pylist()
                )
            )
            yield pa.record_batch(
                {"text": pa.array(texts), "spans": pa.array(spans, pa.list_(span_type))}
            )

    return spark.range(n_examples).mapInArrow(generate_batches, EXAMPLE_COLUMNS)


def _generate_example(rng: Random) -> tuple[str, list[tuple[str, int, int]]]:
    text = _fill_template("{filler}{after}" * rng.randint(0, 3), rng)
    spans = []
    for _ in range(rng.randint(1, 2)):
        random_value = rng.random()
        if random_value < 0.55:
            kind = rng.choice(list(_ENTITY_TEMPLATES))
            value = _fill_template(rng.choice(_ENTITY_TEMPLATES[kind]), rng)
            value = _with_check_digit(value, 0) if kind == "card" else value
            spans.append((kind, len(text), len(text) + len(value)))
        elif random_value < 0.62:
            value = _with_check_digit(
                _fill_template(rng.choice(_CARD_TEMPLATES), rng), rng.randint(1, 9)
            )
        else:
            value = _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
        n_fillers = rng.randint(0, 3)
        text += value + _fill_template("{after}" + "{filler}{after}" * n_fillers, rng)
        if not n_fillers:
            break
    return text, spans


def _with_check_digit(number: str, checksum_offset: int) -> str:
    return number[:-1] + str(
        (checksum_offset - luhn_sum(re.sub(r"\D", "", number[:-1]) + "0")) % 10
    )


def _fill_template(template: str, rng: Random) -> str:
    return re.sub(
        r"#|\{(\w+)\}",
        lambda match: (
            _sample_placeholder(match[1], rng) if match[1] else rng.choice(digits)
        ),
        template,
    )


def _sample_placeholder(name: str, rng: Random) -> str:
    if name in _PLACEHOLDER_CHOICES:
        return _fill_template(rng.choice(_PLACEHOLDER_CHOICES[name]), rng)
    if name == "byte":
        return str(rng.randrange(rng.choice((10, 100, 256, 256))))
    alphabet, min_length, max_length = _RANDOM_STRING_SPECS[name.lower()]
    value = "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
    return (
        value.upper() if name.isupper() else value.title() if name.istitle() else value
    )
