"""Small synthetic corpora for the tests."""

import os
import random
from functools import cache
from pathlib import Path

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from dealsieve.session import create_local_dataframe

# Extra columns whose names collide with the operators' output and temporary columns.
CLASHING_COLUMNS = (
    *(
        "score",
        "kept",
        "count",
        "n_tokens",
        "n_bytes",
        "grade",
        "lang_pred",
        "license",
        "ids",
        "rank",
        "draw",
    ),
    *(
        "doc",
        "doc_key",
        "words",
        "digest",
        "content",
        "labels",
        "set_id",
        "host",
        "page",
        "_salt",
        "_word",
        "a.b",
    ),
)


def random_text(seed, n_words):
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split())
    )


LONG_TEXT = random_text("long", 60_000)

# Null, empty, blank and very long texts, duplicate rows, an ID shared by different texts, and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, LONG_TEXT),
    (5, random_text(5, 40)),
    (5, random_text(5, 40)),
    (6, random_text("first", 40)),
    (6, random_text("second", 40)),
    (7, random_text(5, 40)),
    (8, "12345 ?!"),
    (9, "Ünïcode 日本語 🙂 \x00 text"),
    (None, random_text("anonymous", 40)),
    (None, None),
]


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame from `rows`, with all `CLASHING_COLUMNS` added."""
    df = create_local_dataframe(spark, rows, schema).repartition(3)
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


def encode(text):
    """Return reference token IDs by encoding the full text directly with the `tokenizers` library."""
    return tokenizer().encode(text or "", add_special_tokens=False).ids
