"""Small test corpora. All text is synthetic."""

import random

import duckdb

from tidegust.runtime import create_local_dataframe

_SYLLABLES = (
    "an be co da el fi go hu in jo ka lo mu ne or pa qui ro su té ul vi wo ßa".split()
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "ids start length offset kept score signals votes pool node root size row label block path "
    "host digest record payload overlap counts features grade key n_words n_tokens count"
).split()


def prose(seed, n_words=80):
    """Generate sentences of synthetic words with occasional line breaks."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [85, 7, 5, 3], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def edge_case_documents():
    """Return rows with null or duplicate ids, null, empty or long texts, and unusual characters."""
    return [
        (5, prose(1)),
        (-3, None),
        (2**62 + 1, ""),
        (7, " \t\n\r\x0b\x0c "),
        (8, "x" * 70_000),
        (9, prose(2, 30_000)),
        (10, "naïve 東京  🙂  it's  \n\n a\x00b <|endoftext|> É\x1c."),
        (11, prose(3)),
        (11, prose(3)),
        (11, prose(4)),
        (None, prose(5)),
        (None, None),
    ]


def run_duckdb_sql(sql, **tables):
    """Run a DuckDB query over the named DataFrames and return rows sorted by the first column."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(
            f"SELECT * FROM ({sql}) ORDER BY 1 NULLS FIRST"
        ).fetchall()


def documents_frame(spark, rows):
    """Build a DataFrame of (doc_id, text) rows plus columns that collide with internal names."""
    extra_schema = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    padded_rows = [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]
    return create_local_dataframe(
        spark, padded_rows, f"doc_id long, text string{extra_schema}"
    )
