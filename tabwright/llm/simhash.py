"""Near-duplicate detection with SimHash (Charikar, 2002).

Finding the groups takes one scan of the texts and never shuffles them. Fingerprints are deduplicated before the
trie join, so exact copies add no cost to it.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lower, lpad

from tabwright.llm.columns import null_to_empty, row_digest, row_key
from tabwright.llm.components import find_component_roots
from tabwright.llm.hamming_join import MAX_GROUP_SIZE, find_spanning_edges
from tabwright.llm.hamming_trie import FINGERPRINT_BITS
from tabwright.llm.joins import adaptive_left_join, with_group_min
from tabwright.llm.sieve import drop_rows_at, row_location, ensure_materialized
from tabwright.workspace import materialize

_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the signed fingerprint of UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


@dataclass(frozen=True)
class SimHashDedup:
    """Groups documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Only ASCII letters are lower-cased, and shingles are weighted by their frequency in the full text. A text shorter
    than a shingle forms a single shingle. Null, empty and blank texts have fingerprint 0 and so form one group. Null
    ids sort last, and rows with duplicate ids are grouped by their own text. Empty input produces empty output.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    id_column: str = "doc_id"
    text: str = "text"
    max_group: int = MAX_GROUP_SIZE

    def fingerprint(self) -> Column:
        shingle_words = self.shingle_words
        seed = self.seed

        @arrow_udf("bigint")
        def simhash_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                [simhash(text.as_py(), shingle_words, seed) for text in texts],
                pa.int64(),
            )

        return simhash_udf(null_to_empty(self.text).cast("binary"))

    def _grouped(self, docs: DataFrame, key: Column) -> DataFrame:
        """Return each row's ``key``, its ``fingerprint`` and the minimum key in its group (``first``)."""
        fingerprints_df = materialize(
            docs.select(key.alias("key"), self.fingerprint().alias("fingerprint")),
            "simhashes",
        )
        roots_df = find_component_roots(
            find_spanning_edges(fingerprints_df, self.max_distance, self.max_group)
        )
        components_df = adaptive_left_join(
            fingerprints_df,
            roots_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            spread=col("key"),
        )
        return with_group_min(
            components_df.withColumn("root", coalesce("root", "fingerprint")),
            "root",
            "key",
            "first",
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, its hexadecimal ``fingerprint`` and the minimum id in its group (``component_id``)."""
        return self._grouped(docs, row_key(self.id_column, self.text)).select(
            col("key.id").alias(self.id_column),
            lower(lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
                "fingerprint"
            ),
            col("first.id").alias("component_id"),
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum id in each group, with all its columns. Identical rows are deduplicated too.

        Text is never shuffled: the other rows are filtered out during the file scan.
        """
        docs = ensure_materialized(docs)
        key = (
            row_key(self.id_column, self.text)
            .withField("tie", row_digest(docs))
            .withField("place", row_location(docs))
        )
        return drop_rows_at(
            docs, self._grouped(docs, key).filter("key != first").select("key.place")
        )
