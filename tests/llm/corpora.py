"""Small synthetic corpora for the tests."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from tallyword.sources.inputs import INPUT_COLUMNS
from tests.helpers import make_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or",
    "de": "sch ein ung ver ge ich keit au ü ß tz pf",
    "ru": "ст но то на ен ов ни ра во ко",
}
# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = """score kept own variant member weight count group point shard slot index rank cell pool ids key host
    path label n_words lang_pred component_id start length offset spans covered distance n m terms counts origin band
    section digest row tree position number name checksum part""".split()


def generate_text(seed, words=80, lang="en"):
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )


def corpus(spark, texts):
    """Build a documents DataFrame from strings, or from tuples that begin with `doc_id` and `text`."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    padded_rows = [
        (*row, *(None, None, "en", "web", len(row[1] or ""))[len(row) :])
        for row in rows
    ]
    return make_df(spark, INPUT_COLUMNS["documents"], padded_rows)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "12 345 !?"),
    (5, generate_text("twice")),
    (5, generate_text("twice")),
    (6, generate_text("one of two")),
    (6, generate_text("the other")),
    (None, generate_text("no id")),
    (None, None, None, None, None),
    (7, generate_text("unlabelled"), None, None, None),
    (8, generate_text("long", 40_000)),
    (9, "x" * 5_000),
    (10, "naïve é 😀 ▁ İΣ \x00 <|endoftext|> 語"),
    (-(2**63), generate_text("lowest")),
    (2**63 - 1, generate_text("twice")),
]


def make_edge_case_corpus(spark):
    """Build a corpus of nulls, blanks, duplicates and extreme values, with extra columns to test name collisions."""
    return corpus(spark, EDGE_CASE_ROWS).withColumns(
        {name: lit("in the way") for name in CLASHING_NAMES}
    )


def to_multiset(rows, *columns):
    """Convert a DataFrame or a list of rows to a multiset of tuples."""
    return Counter(
        map(
            tuple,
            rows if isinstance(rows, list) else rows.select(*columns or "*").collect(),
        )
    )
