"""Small synthetic test corpora built from random syllables, with deliberate low-quality text."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ne su ra tö vé zu pa ri do".split()

# Column names that the operators use internally, included to test for name collisions.
CLASHING_NAMES = (
    "doc row row_id id size key hash part run lead content digest label shard rank count kept "
    "copies origin quality good target ids length held_out marks salt key_hash first fingerprint"
).split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def with_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return a copy of ``text`` with random words replaced, duplicated or deleted."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([random_words(rng, 1), [words[pos]] * 2, []])
    return " ".join(words)


def low_quality_text(rng: random.Random, n_words: int) -> str:
    words = random_words(rng, n_words)
    uppercase_text = " ".join(f"{word.upper()}!!" for word in words)
    return rng.choice(
        [uppercase_text, " | ".join(words), " ".join(words[:1] * n_words)]
    )


def edge_case_rows() -> list[tuple]:
    """Return edge-case ``(doc_id, text, source)`` rows, about a third with identical text."""
    rng = random.Random(1)
    duplicate_text = random_text(rng, 60)
    passage = random_text(rng, 55)
    long_text = random_text(rng, 90_000)
    texts = [
        *(
            None,
            None,
            "",
            " \t\n\v\f\r",
            "one",
            "ONE",
            "one two three",
            "one  two\nthree ",
        ),
        *(
            "É é",
            "é é",
            "a\u00a0b \u2003 c\u0085",
            "nul\0 \U0001f9ec",
            "it's <|endoftext|> so",
        ),
        *(random_text(rng, n_words) for n_words in (3, 4, 5, 19, 20, 21, 200, 700)),
        *(
            f"{random_text(rng, n_words)}\n{passage} {random_text(rng, 30 - n_words)}"
            for n_words in (0, 7, 30)
        ),
        *(with_random_edits(rng, duplicate_text, n_edits) for n_edits in (1, 1, 2, 9)),
        *(
            "ha " * 19,
            "ha " * 50,
            "ha ho " * 40,
            f"{passage} and {passage}",
            duplicate_text.upper(),
        ),
        *(long_text, f"{long_text} the end", "x" * 70_000),
        *[duplicate_text] * 20,
    ]
    ids = rng.sample(range(-50, 200), len(texts))
    sources = ["web"] * 5 + ["Web", "books", "", "é", None]
    rows = [
        (doc_id, text, rng.choice(sources))
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    rows += [(-(2**63), random_text(rng, 30), "web"), (2**63 - 1, passage, "books")]
    rows += [
        (None, duplicate_text, None),
        (None, random_text(rng, 40), "web"),
        (None, None, None),
    ]
    return [
        *rows,
        rows[19],
        rows[19],
        (ids[20], random_text(rng, 25), "web"),
        (300, None, "void"),
    ]


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding colliding column names."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    docs = spark.createDataFrame(
        padded_rows, "doc_id BIGINT, text STRING, source STRING"
    )
    return docs.withColumns(
        {name: F.lit(name) for name in [*CLASHING_NAMES, "dotted.name"]}
    )
