"""Small synthetic corpora for the tests."""

import random

from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = "ka lo mi né su ter ban ö ri zu pe vos ing qua del".split()

# Nulls, blanks, non-Latin scripts, unusual whitespace, special tokens, duplicate IDs and rows.
EDGE_CASE_ROWS = [
    (-7, "It's 12345 o'clock,  isn't it?\r\n\n  Yes.\tNo…  <|endoftext|> "),
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "漢字かな交じり文 🙂🙂 e\u0301\u00a0 \u2003x\x00y\x1c z ΟΔΟΣ. İ\u0085 a"),
    (9005, "one two"),
    (9005, "one two"),
    (9006, "same id, first text"),
    (9006, "same id, second text"),
    (None, "a row without an id"),
    (None, None),
    (2**62, "a" * 3000),
]

# Characters and substrings that tokenizers handle as special cases.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u2028\u3000,.;!?'aZséÉßµ1Σİ\u0301漢🙂",
    "'ll",
    "<|endoftext|>",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score ids start end spans offset key size row kept label component_id tie".split()
)


def generate_text(seed, words):
    """Generate sentences of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    pseudo_words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(word + rng.choice(separators) for word in pseudo_words).strip()


def generate_rows(num_rows, words=120):
    return [
        (doc_id, generate_text(doc_id, 1 + (doc_id * 37) % words))
        for doc_id in range(num_rows)
    ]


def create_corpus_df(spark, rows, num_partitions=3):
    """Create a document DataFrame with extra columns that could collide with operator columns."""
    docs_df = create_df(spark, "doc_id long, text string", rows).repartition(
        num_partitions
    )
    return docs_df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    )
