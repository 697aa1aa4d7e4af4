"""Synthetic text generators and pure Python reference helpers."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.builders import to_arrow_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "  two\twords \n",
    "Ärger İstanbul ΣΊΣΥΦΟΣ naïve 日本語 🙂🙂 a\u00a0b\u2003c\x85d \x00 \ufeff e\u0301",
    "it's  don't...  'll (x) 12,5 !?\r\n\r\n  end \u00a0 \u00a0",
    "a a a a a a a\na a a a a a a\n\n\na a",
    "x" * 30_000,
]

_INTERNAL_COLUMN_NAMES = (
    "address block count digest draw fitting grams group_size ids kept key length locator node "
    "number offset paragraph quality replacements row rule score shard spans term verdict words"
).split()
_SYLLABLES = "an be ci do el fu ga ho in ju ka lo me nu or pa qui re so tu".split()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in _INTERNAL_COLUMN_NAMES}
    )


def prose(seed, length=80):
    """Generate `length` synthetic words, grouped into a few sentences per line."""
    rng, parts = random.Random(seed), []
    for position in range(length):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        word = word.capitalize() if position % 10 == 0 else word
        parts.append(word + (" " if position % 10 < 9 else rng.choice([". ", ".\n"])))
    return "".join(parts).strip()


def junk(seed, length=80):
    """Generate low-quality text by corrupting prose in one of three ways, chosen by `seed`."""
    words = prose(seed, length).split()
    return ["### ".join(words), " | ".join(words), "!! ".join(words).upper()][seed % 3]


def replace_random_words(text, n_replacements, seed):
    """Replace `n_replacements` randomly chosen words with new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def split_words(text, lower=False):
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_TO_LOWER if lower else {}))


def write_data_folder(data_dir, texts=(), labels=(), urls=()):
    """Write the documents, labels and pages tables. Document and page IDs start at 0."""
    tables = {
        "documents": to_arrow_table(
            [
                (doc_id, text, "en", None, len(text or ""))
                for doc_id, text in enumerate(texts)
            ],
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        ),
        "labels": to_arrow_table(labels, "doc_id bigint, quality int"),
        "pages": to_arrow_table(list(enumerate(urls)), "page_id bigint, url string"),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_texts(data_dir):
    """Read the documents table into a mapping of doc_id to text."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


def collect_by_id(df):
    """Collect a DataFrame into a dict keyed by its first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
