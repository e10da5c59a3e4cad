"""Helpers that build synthetic text and small DataFrames for the corpus tests."""

import random
import re
from collections import Counter
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "count",
    "rate",
    "kept",
    "fingerprint",
    "_salt",
    "part",
    "features",
    "a.b",
)


def table(spark, rows, ddl):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark, texts):
    """Create a documents DataFrame from (id, text) pairs, or from texts with IDs assigned from 0."""
    pairs = (
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    )
    return table(spark, [(*pair, "en", "web") for pair in pairs], DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def random_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_multiset(df):
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def find_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component, using pairwise comparison."""
    roots, unvisited = {}, sorted(set(nodes))
    while unvisited:
        frontier, root = [unvisited[0]], unvisited.pop(0)
        while frontier:
            node = frontier.pop()
            roots[node] = root
            frontier += [other for other in unvisited if has_edge(node, other)]
            unvisited = [other for other in unvisited if not has_edge(node, other)]
    return roots


@contextmanager
def settings(spark, changed):
    original_values = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)
