"""Small synthetic test corpora, and helpers to load them."""

import random

from tests.support import table

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "Score",
    "found",
    "quality",
    "repeats",
    "repeats_marks",
    "contamination",
    "node",
    "length",
    "offset",
    "ids",
    "count",
    "language",
    "n_tokens",
    "row",
    "a.b",
)


def generate_text(seed, n_words, letters="abcdefghijklmnopqrstuvwxyzéü"):
    rng = random.Random(seed)
    words = ("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words))
    return " ".join(words)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, generate_text("no id", 60)),
    (None, None),
    (9004, generate_text("repeated row", 70)),
    (9004, generate_text("repeated row", 70)),
    (9005, generate_text("shared id", 50)),
    (9005, generate_text("other text under that id", 50)),
    (-7, "One"),
    (9006, "Größe 日本語 🙂\x00 it's  <|endoftext|> # 　 x \n\n y"),
    (9007, generate_text("very long", 40_000)),
]


def make_corpus(spark, rows, n_partitions=3):
    """Build a DataFrame from (id, text) rows, with every conflicting column set to "extra"."""
    schema = "doc_id long, text string, " + ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMNS
    )
    padded_rows = [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]
    return table(spark, schema, padded_rows).repartition(n_partitions)
