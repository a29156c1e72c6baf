"""Small synthetic corpora for tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "shard route rank start key bucket size count score kept removed copies class_id keep_id "
    "draw label toxic host line row weight target taken ids node block n_words spans quality"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def generate_text(seed, num_words, vocab_size=5000):
    """Generate reproducible text with ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return spark.createDataFrame(rows_with_length, DOCUMENT_SCHEMA)


def with_conflicting_columns(docs):
    return docs.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows():
    """Return document rows with unique ids, covering nulls and empty, very long or unusual text."""
    long_text = generate_text("long", 60_000)
    return [
        (-5, generate_text("first", 80), None, None),
        (0, None, "en", "web"),
        (1, "", None, "web"),
        (2, " \t\n\r\x0b\x0c ", "en", None),
        (3, "one", "en", ""),
        (4, long_text, "en", "web"),
        (5, long_text[1000:200_000], "en", "web"),
        (6, "a" * 30_000, "en", "web"),
        (7, "la " * 3_000, "fr", "Web"),
        (8, "la\n" * 40, "fr", "wéb"),
        (9, "naïve café 漢字 😀 \x00   İſK\x1c\x85 " * 20, "de", "web"),
        (10, generate_text("first", 80).upper(), "en", "web"),
        (2**62, generate_text("first", 80), "en", "web"),
    ]
