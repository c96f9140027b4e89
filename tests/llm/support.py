"""Shared test helpers: small corpus builders and brute-force reference implementations. All texts are synthetic."""

import random
import re
import string
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  TWO",
    "ÉCOLE école İ ß \u00a0 a\u2003b \x1c\x85 😀 日本語 \x00 end",
    "x" * 70_000,
    " ".join(f"w{i * i % 1009}" for i in range(70_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id node row place bucket tile size score shard position count tokens vector weight draw block a.b".split()


def table(table_name, rows):
    """Build an Arrow table from tuples of the schema's leading columns, filling the other columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )


def create_dataframe(spark, table_name, rows):
    """Create a DataFrame from the rows, adding columns whose names collide with the operators' internal columns."""
    return spark.createDataFrame(table(table_name, rows)).select(
        "*", *(lit("extra").alias(column) for column in CONFLICTING_COLUMNS)
    )


def write_corpus(corpus_dir, **tables):
    """Write a corpus as Parquet files, leaving omitted tables empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            table(table_name, tables.get(table_name, [])),
            corpus_dir / f"{table_name}.parquet",
        )
    return str(corpus_dir)


def read_rows(corpus_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split_words(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def generate_text(seed, num_words=80):
    rng = random.Random(seed)
    syllables = "ta re mi lo an ke su vo in da el pu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def expected_component_labels(ids, edges):
    """Map each id to the smallest id in its connected component, using breadth-first search."""
    neighbours, labels = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(ids):
        frontier = {start} - labels.keys()
        while frontier:
            labels.update(dict.fromkeys(frontier, start))
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - labels.keys()
    return labels
