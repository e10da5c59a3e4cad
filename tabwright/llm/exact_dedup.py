"""Exact deduplication of new documents, both within the batch and against a historical corpus.

The history is indexed in a :class:`DigestIndex`. Each slot holds a text's full digest, the locator of the retained
row and the copy count. A new row whose digest is in the index duplicates that row; the rest form new groups.
A digest match alone never marks a duplicate: the row is also compared byte for byte with its group's representative.

Duplicates are pre-aggregated before any shuffle, and joins are salted. The texts to compare are fetched by locator,
and each is shuffled once per task, however many copies the task has read. No other text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    lower,
    replace,
    sha2,
    struct,
    unhex,
)

from tabwright.llm.columns import named, null_to_empty, row_digest, row_key
from tabwright.llm.digest_index import DigestIndex
from tabwright.llm.joins import salted_left_join
from tabwright.llm.sieve import (
    drop_rows_at,
    select_rows_at,
    row_location,
    ensure_materialized,
)
from tabwright.workspace import materialize

WHITESPACE = " \t\n\x0b\x0c\r"


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _rank() -> Column:
    """Build the sort key whose minimum is retained per group. Its ``key`` and ``place`` fields locate the row."""
    return struct(
        (-length("text")).alias("shortness"),
        row_key("id", "text").alias("key"),
        "new",
        "tie",
        "place",
    )


def _representative_sort_key(rank_column: str) -> Column:
    """Sort a group's representative first. ``place`` is excluded because it changes when files are rewritten."""
    return struct(
        f"{rank_column}.new", f"{rank_column}.shortness", f"{rank_column}.key"
    )


class HistoricalCorpus(NamedTuple):
    """Previously ingested ``docs`` and their ``index``. Only documents that new rows duplicate are normalized.

    The documents may have been moved or compacted since they were indexed.
    """

    docs: DataFrame
    index: DigestIndex


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicates rows whose full texts are identical after removing the ``ignored`` characters.

    Each group retains the row with the longest original text, with ties broken by lowest id, so a new row can
    supersede a historical one. Null, empty and blank texts form one group. Null ids sort last, rows with duplicate ids
    are grouped by their own texts, and a fully duplicated row is retained once, preferring the historical copy. Other
    columns are ignored regardless of name. Empty input produces empty output, and an empty history matches nothing.
    """

    ignored: str = WHITESPACE
    id_column: str = "doc_id"
    text: str = "text"
    digest: Callable[[Column], Column] = sha256

    def _texts(self, docs: DataFrame, new: bool, tie: Column | int = 0) -> DataFrame:
        """Select each row's ``id``, ``text`` and location (``place``). ``tie`` breaks ties on equal id and text."""
        texts = docs.select(
            named(self.id_column).alias("id"),
            null_to_empty(self.text).alias("text"),
            lit(new).alias("new"),
            lit(tie).cast("bigint").alias("tie"),
        )
        texts = ensure_materialized(texts)
        return texts.select(*texts.columns, row_location(texts).alias("place"))

    def _normalized(self) -> Column:
        return reduce(
            lambda text, char: replace(text, lit(char)), self.ignored, col("text")
        )

    def _digests(self, texts: DataFrame) -> DataFrame:
        """Compute and materialize each row's ``digest`` and ``rank``."""
        digests = texts.select(
            self.digest(self._normalized()).alias("digest"), _rank().alias("rank")
        )
        return materialize(digests, "digests")

    @staticmethod
    def _index(
        digests: DataFrame,
        path: str | None = None,
        base_index: DigestIndex | None = None,
    ) -> DigestIndex:
        entries = digests.selectExpr("digest", "rank AS winner", "1L AS copies")
        row_count = digests.count()
        if base_index is not None:
            entries = entries.union(base_index.entries().select("digest", "slot.*"))
            row_count = row_count + len(base_index)
        slots = entries.groupBy("digest").agg(
            expr("struct(min(winner) AS winner, sum(copies) AS copies) AS slot")
        )
        return DigestIndex.build(slots, row_count, path)

    def index(
        self,
        docs: DataFrame,
        path: str | None = None,
        base_index: DigestIndex | None = None,
    ) -> DigestIndex:
        """Index ``docs`` and merge in the entries of ``base_index`` without re-reading their texts.

        The index is written to ``path``, which must differ from that of ``base_index``, or else to a new shared folder.
        """
        return self._index(
            self._digests(self._texts(docs, new=False)), path, base_index
        )

    @staticmethod
    def _grouped(digests: DataFrame, row_count: int, index: DigestIndex) -> DataFrame:
        """Add the group's retained row (``winner``), ``size`` and representative for byte comparison (``witness``).

        Rows with a non-null ``variant`` are known to differ from their digest's representative and group by that text.
        """
        probes = digests.groupBy("digest", "variant").agg(
            expr("min(rank) FILTER (WHERE rank.new OR variant IS NOT NULL) AS best"),
            expr("count(*) AS present"),
            expr("every(rank.new) AS only_new"),
        )
        lookup_results = index.look_up(probes, row_count).withColumn(
            "slot", expr("if(variant IS NULL, slot, NULL)")
        )
        groups = lookup_results.selectExpr(
            "digest",
            "variant",
            "least(slot.winner, best) AS winner",
            "coalesce(slot.winner, best) AS witness",
            "present + if(only_new, coalesce(slot.copies, 0), 0) AS size",
            "slot IS NOT NULL AS in_history",
        )
        return salted_left_join(
            digests, groups, "digest", "variant", spread=col("rank.place")
        )

    def _strays(
        self, duplicates: DataFrame, fetched_texts: DataFrame
    ) -> DataFrame | None:
        """Return the ``key`` and text (as ``variant``) of rows whose representative differs or is missing, or None.

        The fetched rows are grouped by normalized text, and the first row of each group must be a representative.
        """
        normalized_df = fetched_texts.select(
            self._normalized().alias("variant"), _rank().alias("rank")
        )
        variants = normalized_df.groupBy("variant").agg(
            F.min(_representative_sort_key("rank")).alias("leader")
        )
        representatives = (
            duplicates.select(_representative_sort_key("witness").alias("leader"))
            .distinct()
            .hint("merge")
        )
        unmatched_leaders = materialize(
            variants.select("leader").join(representatives, "leader", "anti"),
            "unwitnessed",
        )
        if unmatched_leaders.isEmpty():
            return None
        unmatched_variants = variants.join(unmatched_leaders.hint("merge"), "leader")
        mismatches = salted_left_join(
            normalized_df, unmatched_variants, "variant", spread=col("rank.place")
        ).filter("leader IS NOT NULL")
        return materialize(
            mismatches.select("rank.key", "variant").dropDuplicates(["key"]), "strays"
        )

    def _judged(
        self,
        digests: DataFrame,
        texts: DataFrame,
        index: DigestIndex,
        history_texts: DataFrame | None = None,
    ) -> DataFrame:
        """Group and verify the ``digests`` of ``texts``. Representatives in ``history_texts`` are looked up by id."""
        row_count = digests.count()
        grouped_df = materialize(
            self._grouped(
                digests.selectExpr("*", "string(NULL) AS variant"), row_count, index
            ),
            "groups",
        )
        duplicates = grouped_df.filter("rank != witness")
        locations = duplicates.selectExpr("explode(array(rank.place, witness.place))")
        if history_texts is not None:
            representative_ids = (
                duplicates.filter("in_history")
                .selectExpr("witness.key.id", "true AS wanted")
                .distinct()
            )
            history_locations = salted_left_join(
                history_texts.select("id", "place"),
                representative_ids,
                "id",
                spread=col("place"),
            )
            locations = locations.union(
                history_locations.filter("wanted").select("place")
            )
            texts = texts.union(history_texts)
        mismatches = self._strays(
            duplicates, select_rows_at(texts, col("place"), locations)
        )
        if mismatches is None:
            return grouped_df
        digests_with_variants = salted_left_join(
            digests.select("*", "rank.key"), mismatches, "key", spread=col("rank.place")
        )
        return self._grouped(digests_with_variants, row_count, index)

    def _judged_against(
        self, docs: DataFrame, history: HistoricalCorpus | None, tie: Column | int = 0
    ) -> DataFrame:
        texts = self._texts(docs, new=True, tie=tie)
        if history is None:
            return self._judged(
                self._digests(texts), texts, self._index(self._digests(texts.limit(0)))
            )
        return self._judged(
            self._digests(texts),
            texts,
            history.index,
            self._texts(history.docs, new=False),
        )

    def _report(self, grouped_df: DataFrame) -> DataFrame:
        return grouped_df.select(
            col("rank.key.id").alias(self.id_column),
            col("winner.key.id").alias("keep_id"),
            col("size").alias("group_size"),
            expr("rank = winner AS kept"),
            lower(F.hex("digest")).alias("digest"),
            "in_history",
        )

    def verdicts(
        self, docs: DataFrame, history: HistoricalCorpus | None = None
    ) -> DataFrame:
        """Return each new row's id, its group's ``keep_id`` and ``group_size`` (including history), whether it is
        ``kept``, its hexadecimal ``digest``, and whether its text is ``in_history``.
        """
        return self._report(self._judged_against(docs, history))

    def merged_verdicts(
        self, history_docs: DataFrame, docs: DataFrame, path: str | None = None
    ) -> DataFrame:
        """Index ``history_docs`` at ``path`` and return the :meth:`verdicts` for both historical and new rows."""
        history_texts = self._texts(history_docs, new=False)
        new_texts = self._texts(docs, new=True)
        history_digests = self._digests(history_texts)
        new_digests = self._digests(new_texts)
        return self._report(
            self._judged(
                history_digests.union(new_digests),
                history_texts.union(new_texts),
                self._index(history_digests, path),
            )
        )

    def keep(
        self, docs: DataFrame, history: HistoricalCorpus | None = None
    ) -> DataFrame:
        """Return the deduplicated new rows with all columns. A row hash breaks ties on equal id and text."""
        docs = ensure_materialized(docs)
        grouped_df = self._judged_against(docs, history, row_digest(docs))
        return drop_rows_at(
            docs, grouped_df.filter("rank != winner").select("rank.place")
        )
