"""Classify URLs using allow and block lists, falling back to gradient-boosted trees on lexical features.

Feature extraction, training and scoring all run in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    expr,
    greatest,
    length,
    lit,
    log1p,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
    xxhash64,
)

from tabwright.llm.columns import bind_once, null_to_empty, pack_row, unpack_row
from tabwright.llm.joins import adaptive_left_join
from tabwright.llm.url_rules import (
    ALLOW,
    BLOCK,
    url_host,
    url_path,
    url_query,
    with_matching_rule,
)
from tabwright.sources.storage import VersionedFolder, escape_glob, write_table
from tabwright.workspace import materialize

MAX_TRAINING_URLS = 500_000
_URLS_PER_TASK = 50_000
# Pseudo-count that smooths each suffix's block rate towards the overall rate.
_PRIOR_WEIGHT = 20
_SUFFIX_COLUMNS = ("top_domain", "extension")
_SAVED_TABLES = ("suffixes", "summary")


def _count(text: str, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _match_ratio(text: str, pattern: str) -> Column:
    return _count(text, pattern) / greatest(length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""
    characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    probabilities = transform(
        characters, lambda char: 1 - length(replace(text, char)) / length(text)
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def lexical_features() -> dict[str, Column]:
    """Return the features of ``url``, ``host``, ``path`` and ``query`` that need no fitted statistics."""
    return {
        **{f"{part}_length": length(part) for part in ("url", "host", "path", "query")},
        "host_depth": _count("host", r"[^.]+"),
        "path_depth": _count("path", r"[^/]+"),
        "parameters": _count("query", r"[^&;]+"),
        "host_hyphens": _count("host", "-"),
        "escapes": _count("url", "[%@]"),
        **{
            f"{part}_digit_ratio": _match_ratio(part, "[0-9]")
            for part in ("url", "host")
        },
        **{
            f"{part}_entropy": bind_once(col(part), _entropy)
            for part in ("url", "host")
        },
    }


def with_url_parts(urls: DataFrame) -> DataFrame:
    """Add the ``host``, ``path``, ``query``, ``top_domain`` and file ``extension`` of each non-null ``url``."""
    url = col("url")
    parsed = urls.withColumns(
        {"host": url_host(url), "path": url_path(url), "query": url_query(url)}
    )
    top_domain = regexp_extract("host", r"\.([^.:]{1,63})\.?(?::[0-9]*)?\z", 1)
    extension = lower(regexp_extract("path", r"\.([A-Za-z][A-Za-z0-9]{0,4})\z", 1))
    return parsed.withColumns({"top_domain": top_domain, "extension": extension})


def _with_features(
    parsed: DataFrame, suffixes: DataFrame, block_rate: float
) -> DataFrame:
    features = list(lexical_features().values())
    for kind in _SUFFIX_COLUMNS:
        counts = (
            suffixes.filter(col("kind") == kind)
            .drop("kind")
            .toDF(kind, f"{kind}_urls", f"{kind}_blocked")
        )
        parsed = adaptive_left_join(parsed, counts, kind, spread=col("url"))
        total, blocked = (coalesce(name, lit(0)) for name in counts.columns[1:])
        features += [
            length(kind),
            log1p(total),
            (blocked + _PRIOR_WEIGHT * block_rate) / (total + _PRIOR_WEIGHT),
        ]
    return parsed.withColumn(
        "features",
        array_to_vector(array(*(value.cast("double") for value in features))),
    )


@dataclass(frozen=True)
class UrlModel:
    """A gradient-boosted tree classifier and the per-suffix counts it was trained with.

    Unless the training labels contained both classes, ``trees`` is None and every URL scores ``block_rate``.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        *,
        trees: int = 20,
        depth: int = 4,
        max_urls: int = MAX_TRAINING_URLS,
        seed: int = 42,
    ) -> UrlModel:
        """Train on a two-column DataFrame of URLs and labels, where true or 1 means blocked.

        Suffix counts use all rows, while the trees are trained on a seeded sample of at most ``max_urls``. Rows with
        nulls are dropped. URLs are deduplicated and labelled as blocked if any of their rows is.
        """
        deduped = (
            labelled.toDF("url", "label")
            .dropna()
            .groupBy("url")
            .agg(expr("max(int(boolean(label))) AS label"))
        )
        parsed = with_url_parts(materialize(deduped, "labelled-urls"))
        count, block_rate = parsed.selectExpr(
            "count(*)", "coalesce(avg(label), 0)"
        ).first()
        by_suffix = parsed.unpivot(
            "label", list(_SUFFIX_COLUMNS), "kind", "suffix"
        ).groupBy("kind", "suffix")
        suffixes = materialize(
            by_suffix.agg(F.count("*").alias("urls"), F.sum("label").alias("blocked")),
            "suffixes",
        )

        hashed = parsed.withColumn(
            "draw", pmod(xxhash64(lit(seed), "url"), lit(max(count, 1)))
        )
        sample = hashed.filter(col("draw") < max_urls)
        if count > max_urls:
            sample = sample.orderBy("draw", "url").limit(max_urls)
        num_partitions = min(count, max_urls) // _URLS_PER_TASK + 2
        partitioned = _with_features(sample, suffixes, block_rate).repartitionById(
            num_partitions, col("draw").cast("int")
        )
        train_df = (
            partitioned.sortWithinPartitions("url")
            .select("features", "label")
            .persist()
        )
        try:
            has_both_classes = train_df.selectExpr("min(label) < max(label)").first()[0]
            classifier = GBTClassifier(
                maxIter=trees, maxDepth=depth, stepSize=0.2, seed=seed
            )
            return cls(
                classifier.fit(train_df) if has_both_classes else None,
                suffixes,
                block_rate,
            )
        finally:
            train_df.unpersist()

    def save(self, folder: str) -> None:
        """Save the model as the next version in ``folder``. The version is visible only once fully written."""
        spark = self.suffixes.sparkSession
        versions = VersionedFolder(spark, str(folder), _SAVED_TABLES)
        version = versions.next()
        if self.trees:
            self.trees.save(versions.path(version, "trees"))
        write_table(self.suffixes, versions.path(version, "suffixes"))
        summary = (
            lit(self.block_rate).alias("block_rate"),
            lit(self.trees is not None).alias("has_trees"),
        )
        write_table(spark.range(1).select(*summary), versions.path(version, "summary"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> UrlModel:
        """Load the latest complete model version from ``folder``."""
        versions = VersionedFolder(spark, str(folder), _SAVED_TABLES)
        if (version := versions.newest()) is None:
            raise FileNotFoundError(f"{folder} holds no complete URL model")
        suffixes, summary = (
            spark.read.parquet(escape_glob(versions.path(version, name)))
            for name in _SAVED_TABLES
        )
        block_rate, has_trees = summary.first()
        trees = (
            GBTClassificationModel.load(versions.path(version, "trees"))
            if has_trees
            else None
        )
        return cls(trees, suffixes, block_rate)

    def with_score(self, parsed: DataFrame) -> DataFrame:
        """Add ``block_score``, from 0 to 1, to the result of :func:`with_url_parts`."""
        if self.trees is None:
            return parsed.withColumn("block_score", lit(self.block_rate))
        scored = self.trees.transform(
            _with_features(parsed, self.suffixes, self.block_rate)
        )
        return scored.select(
            *parsed.columns, vector_to_array(col("probability"))[1].alias("block_score")
        )


def judge_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: DataFrame,
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Classify URLs, adding or replacing ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest matching rule sets the verdict (see :func:`with_matching_rule`). Without a match, a URL is blocked if
    its score exceeds ``threshold``. Null URLs are treated as empty, and URLs without ``://`` have an empty host and
    path. Long URLs are not truncated, duplicate rows are preserved, and empty input produces empty output.
    """
    with_rules = with_matching_rule(
        with_url_parts(pack_row(pages, url=null_to_empty(url))), rules
    )
    verdict = coalesce(
        "ruling", when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    )
    classified = model.with_score(with_rules).withColumn("verdict", verdict)
    return unpack_row(classified, "host", "path", "rule", "verdict", "block_score")
