"""Small test corpora. All words and texts are synthetic."""

import random
import zlib
from string import ascii_lowercase

import duckdb

from tests.support.tables import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with columns the operators create.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "kept",
    "score",
    "size",
    "key",
    "content",
    "text_hash",
    "document",
    "node",
    "copies",
    "rank",
    "piece",
)


def generate_text(words, seed):
    """Generate a text of `words` random words. Different seeds are unlikely to produce the same words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 10)))
        for _ in range(words)
    )


def documents(spark, rows):
    """Build a multi-partition DataFrame from (id, text[, lang[, source]]) rows, adding the conflicting columns."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), *["clash"] * len(CONFLICTING_COLUMN_NAMES))
        for row in rows
    ]
    return frame(
        spark,
        ", ".join(
            [DOCUMENT_SCHEMA, *(f"{name} string" for name in CONFLICTING_COLUMN_NAMES)]
        ),
        padded_rows,
    ).repartition(3)


def edge_case_rows():
    """Return rows covering nulls in each column, empty, blank and long texts, duplicates, and an id with two texts."""
    return [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \t\n", "en", "a"),
        (None, generate_text(20, "nameless"), "en", "a"),
        (4, generate_text(90, "repeated"), "fr", "b"),
        (4, generate_text(90, "repeated"), "fr", "b"),
        (4, generate_text(30, "same id"), "fr", None),
        (5, generate_text(150_000, "long"), None, "b"),
        (6, "ñ€😀\x00" * 700, "es", "c"),
    ]


def run_sql(sql, data_dir):
    """Run a DuckDB query against the corpus tables in `data_dir` and return the rows."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).fetchall()


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in nodes}
