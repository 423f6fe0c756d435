"""A small edge-case corpus. All texts, addresses and account numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterworks.sources.tables import create_small_dataframe

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "labels": {"doc_id": _ID, "quality": pa.int32()},
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
    "embeddings": {"vec_id": _ID, "embedding": pa.list_(pa.float32())},
}

# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = (
    "score Fingerprint token_ids decoded pii redacted words start end count host path verdict node"
    " vector term n_words contaminated predicted held_out label _row _original _id_hash _salt"
    " a.b c`d"
).split()

_SYLLABLES = {
    "en": "th er on an re in ed",
    "de": "sch ung ein ich ü keit ß",
    "ru": "по ст но ль",
}


def prose(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[lang].split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_noisy_text(seed: int, num_words: int) -> str:
    """Generate low-quality text by inserting symbols between words."""
    return prose(seed, num_words).replace(" ", "$$$ ### ")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return create_small_dataframe(
        spark, "doc_id long, text string", enumerate(texts)
    ).repartition(3)


def collect_column_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by the DataFrame's first column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]


def write_tables(
    data_dir: Path, extra_columns: Sequence[str] = (), **tables: Iterable[tuple]
) -> str:
    """Write each table as Parquet with the extra columns added, and return the directory path."""
    for name, rows in tables.items():
        schema = pa.schema(
            SCHEMAS[name] | dict.fromkeys(extra_columns, pa.map_(_TEXT, _ID))
        )
        records = [
            dict(zip(schema.names, row)) | dict.fromkeys(extra_columns, [("x", 1)])
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, empty and very long texts, ties, and duplicate rows and IDs."""
    shared_text = prose(100, 70)
    item_text = prose(101, 25)
    long_text = prose(102, 70_000)
    texts = [
        *(
            None,
            "",
            " \t\r\n",
            "?!",
            "one",
            "ONE",
            "Élan vital",
            "élan\xa0vital\x00\u2028 \x0b😀",
        ),
        *(
            shared_text,
            shared_text.upper(),
            f"  {prose(103, 9)}\n{shared_text}\t\t{prose(104, 30)} ",
        ),
        *(
            long_text,
            long_text[2000:] + " the end",
            "echo " * 300,
            "echo " * 50,
            "x" * 5000,
        ),
        f"{prose(105, 40)} {item_text.upper()[:-20]}, {prose(106, 5)} Short, item.",
        f"{prose(107, 80)} jo@mail.example.com 10.0.0.1 4111 1111 1111 1111, +1 (555) 010-0199",
        "it's <|endoftext|> they'll  ",
    ]
    docs = [
        (n, prose(n, 60 + n, lang), lang, "web")
        for n in range(60)
        for lang in [_pick_language(n)]
    ]
    docs += [(n, make_noisy_text(n, n), "en", "web") for n in range(60, 90)]
    docs += [(n, text, None, None) for n, text in enumerate(texts, start=100)]
    docs += [
        docs[3],
        docs[3],
        (4, shared_text),
        (-5, prose(1, 61, "de")),
        (2**63 - 1, shared_text),
    ]
    docs += [
        (None, shared_text),
        (None, prose(108, 60)),
        (None, prose(108, 60)),
        (None, None),
    ]

    labels = [(n, int(n < 60)) for n in range(90)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (95, 0),
        (6, 7),
    ]
    items = [
        (10, item_text),
        (9, item_text),
        (9, item_text),
        (2, "short ITEM"),
        (None, shared_text),
        (3, None),
    ]
    return {
        "documents": docs,
        "labels": labels,
        "benchmark": [
            *items,
            (4, ""),
            (5, "..."),
            (6, "echo " * 12),
            (7, "élan vital"),
        ],
        "pages": _make_edge_case_pages(),
        "embeddings": _make_edge_case_embeddings(),
    }


def _pick_language(doc_id: int) -> str:
    return list(_SYLLABLES)[doc_id % 3]


def _make_edge_case_pages() -> list[tuple]:
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "http://",
            "http://com",
            "http://a.com?x=/",
            "x://COM/",
        ),
        *(
            "https://Example.com/en/1",
            "https://example.com/EN/",
            "http://notexample.com/en/",
        ),
        *(
            "http://a.www.example.com/en/",
            "http://example.com:80/en/",
            "http://É.net/es/#x",
        ),
        *(
            "http://a.org/?u=http://b.net/fr/",
            "http://a.net/es",
            "http://a.org/b.net/fr/\n",
        ),
        *(
            "http://ads.a.org/",
            "http://roads.a.org/",
            "http://casino.com/",
            "http://a.org/x.EXE",
        ),
    ]
    pages = [
        (n, url, f"<nav>menu</nav><article><p>{n}</article>")
        for n, url in enumerate(urls)
    ]
    long_html = "<article>" + "<p>again &amp; again" * 5000 + "</article>"
    return [
        *pages,
        pages[7],
        (7, urls[7], None),
        (None, urls[7], ""),
        (50, urls[7], long_html),
    ]


def _make_edge_case_embeddings() -> list[tuple]:
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(20 * n, vector) for n, vector in enumerate(invalid_vectors, start=10)]
    rows += [(n, [1.0, 2.0]) for n in range(30)] + [
        (n, [n - 40.0, 1.0]) for n in range(30, 45)
    ]
    return [*rows, rows[-1], (None, [9.0, 9.0]), (-20, [-1.0]), (60, [3e38, -3e38])]
