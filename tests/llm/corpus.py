"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords\n",
    "12 34 !!",
    "no break and\u0085other\x1cblanks here",
    "ÉCOLE İstanbul Straße 日本語 😀 é",
    "nul\x00inside # * $ % & | < >",
    "same\nsame\n\n \n \nsame\r\nsame",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, vocab_size=5_000):
    """Generate a reproducible sequence of random words that differs by seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_words(text, *positions, mark="x"):
    """Return ``text`` with the words at ``positions`` replaced by placeholders."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def documents_frame(spark, records):
    """Create a DataFrame from ``(doc_id, text, lang, source)`` tuples. Trailing fields are optional."""
    return frame(spark, list(records), DOCUMENTS_SCHEMA)


def indexed_documents_frame(spark, texts):
    """Create a documents DataFrame, using each text's index in ``texts`` as its ``doc_id``."""
    return documents_frame(spark, enumerate(texts))


def records(df):
    return df.toArrow().to_pylist()


def collect_by_id(df):
    collected = records(df)
    assert len({record["doc_id"] for record in collected}) == len(collected)
    return {record["doc_id"]: record for record in collected}
