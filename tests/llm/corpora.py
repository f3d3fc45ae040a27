"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})

SYLLABLES = {
    "north": "ka ro mi tu sen vol ä ßi dra ek".split(),
    "south": "la zé po qui na bue ño ji co fa".split(),
    "east": "xu 文 wy gh 字 yo zh ui hm ww".split(),
}


class TextGenerator:
    """Generate reproducible text in synthetic languages."""

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)

    def words(self, n_words: int, lang: str = "north") -> list[str]:
        rng = self.random
        return [
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(n_words)
        ]

    def line(self, n_words: int, lang: str = "north") -> str:
        return " ".join(self.words(n_words, lang))

    def text(self, n_lines: int, lang: str = "north") -> str:
        return "\n".join(
            self.line(self.random.randint(15, 30), lang) for _ in range(n_lines)
        )

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for word in self.words(n_edits):
            words[self.random.randrange(len(words))] = word
        return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with exact and near duplicates, shared passages, nulls, blanks and duplicate IDs."""
    text_gen = TextGenerator(1)
    first_text, second_text, duplicate_text, null_id_text = (
        text_gen.text(8) for _ in range(4)
    )
    passage = text_gen.line(90)
    return [
        (5, first_text),
        (3, first_text),
        (4, text_gen.edited(first_text, 2)),
        (6, first_text.upper()),
        (7, first_text.replace(" ", " \t")),
        (-8, second_text),
        (9, f"{text_gen.text(2)} {passage} {text_gen.text(2)}"),
        (10, f"{passage}\n\n{text_gen.text(3)}\n \n{passage}"),
        (11, duplicate_text),
        (11, duplicate_text),
        (12, text_gen.text(4)),
        (12, text_gen.edited(second_text, 1)),
        (None, second_text),
        (None, null_id_text),
        (None, null_id_text + " more"),
        (13, None),
        (14, None),
        (None, None),
        (15, ""),
        (16, " \n\t\r\x0b\x0c"),
        (17, "one"),
        (18, "ONE"),
        (19, "one two\x00three four \U0001f600"),
        (20, "la " * 300),
        (21, "x" * 1000),
        (2**62, "la " * 70),
        *((30 + i, text_gen.text(5)) for i in range(12)),
    ]


def make_document_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the documents schema from ``(doc_id, text[, lang[, source]])``."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    for record in records:
        record["n_chars"] = None if record["text"] is None else len(record["text"])
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def make_documents_df(spark, rows: list[tuple]):
    return spark.createDataFrame(make_document_table(rows)).coalesce(3)


def write_corpus(corpus_dir: Path, rows=(), benchmark=(), labels=()) -> str:
    pq.write_table(make_document_table(list(rows)), corpus_dir / "documents.parquet")
    for name, schema, values in (
        ("benchmark", BENCHMARK_SCHEMA, benchmark),
        ("labels", LABELS_SCHEMA, labels),
    ):
        records = [dict(zip(schema.names, row)) for row in values]
        pq.write_table(
            pa.Table.from_pylist(records, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def read_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(record.values()) for record in table.to_pylist()]


def collect_multiset(df, *columns) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))
