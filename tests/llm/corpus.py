"""Small synthetic corpora for tests."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators also use internally.
CLASHING_NAMES = (
    "row",
    "digest",
    "found",
    "score",
    "fingerprint",
    "place",
    "key",
    "group",
    "winner",
    "length",
    "ids",
)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "Ünï çödé 漢字 🙂 and a few more\x00words"),
    (6, "said twice in one and the same row"),
    (6, "said twice in one and the same row"),
    (7, "one id with this text"),
    (7, "and the same id with quite another"),
    (None, "a row that has no id at all"),
    (None, None),
    (-8, " ".join(f"long{n % 5003}" for n in range(30_000))),
    (9, "x" * 20_000),
]


def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CLASHING_NAMES, "dotted.name"))
    )


def random_text(
    seed, num_words, syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "po")
):
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
