"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from paysieve.sources.tables import create_small_df

# Column names that the operators also use internally.
CLASHING_COLUMNS = (
    "doc",
    "variant",
    "block",
    "shard",
    "start",
    "end",
    "size",
    "root",
    "kind",
    "value",
    "row",
    "id",
    "a.b",
)


def words(seed, count):
    """Generate random words that are very unlikely to be generated by another seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def random_text(seed, count):
    return " ".join(words(seed, count))


def apply_random_edits(text, seed, n_edits):
    """Return the text with random word substitutions, deletions and insertions."""
    rng, result = random.Random(seed), text.split()
    for word in words(f"edit {seed}", n_edits):
        pos = rng.randrange(len(result))
        result[pos : pos + 1] = rng.choice([[word], [], [word, result[pos]]])
    return " ".join(result)


def create_documents_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df):
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def clashing_columns_preserved(rows):
    return all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)
