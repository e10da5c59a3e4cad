"""Detect each file's license from its own text, falling back to the nearest license file up the directory tree.

Headers, notices and license files are matched against templates by cosine similarity of sparse TF-IDF vectors over
unigrams and bigrams. IDF is computed from the templates only, so a file's result does not depend on the rest of the
corpus. Passages are deduplicated before scoring. The prefilter skips a passage only if the terms it shares with
each template cannot reach the similarity threshold.

Scanning and scoring use only built-in Spark functions.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Set

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from tabwright.llm.columns import bind_once, named, null_to_empty
from tabwright.llm.joins import adaptive_left_join
from tabwright.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    build_standard_templates,
)
from tabwright.operators.bounded import TooLargeError
from tabwright.workspace import materialize

# The SPDX value for a license that is present but not recognized.
UNKNOWN_LICENSE = "NOASSERTION"
MIN_SIMILARITY = 0.6
# Template vectors are broadcast and take at most a few dozen bytes per character.
MAX_TEMPLATE_CHARS = 4 << 20
# Upper bound on the rounding error in a similarity score.
_ROUNDING_TOLERANCE = 1e-6
# Word frequencies are estimated from a sample of text prefixes. The sample affects performance only, never results.
_GLIMPSE_ROWS, _GLIMPSE_CHARS = 500, 2000

# Unless it is uppercase, a license filename may contain only license families and versions besides the keyword.
_LICENSE_FAMILY_PATTERN = r"(?:mit|isc|bsd|apache|zlib|boost|[al]?gpl|mpl|epl|gfdl|cc|lesser|lib|v?[0-9])v?[0-9]*+"
_PLAIN_FILENAME_PATTERN = rf"(?i:(?:{_LICENSE_FAMILY_PATTERN}[-_.]){{0,4}}(?:(?:un)?licen[cs]e|copying|copyright)(?:[-_.]{_LICENSE_FAMILY_PATTERN}){{0,4}})"
_UPPERCASE_FILENAME_PATTERN = r"(?:[A-Z0-9.]++[-_])?(?:LICEN[CS]E|COPYING)(?:[-_][A-Za-z0-9]++|\.[A-Z0-9]{2,}+|\.[0-9]){0,6}"
LICENSE_FILE_PATTERN = rf"^(?:{_PLAIN_FILENAME_PATTERN}|{_UPPERCASE_FILENAME_PATTERN})(?i:\.(?:txt|md|rst))?\z"
# Match a file's own license declaration, even if it has no template. A reference to a license file does not count.
_SPDX_TAG_PATTERN = r"SPDX-License-Identifier:[\x20\t]*+(\S[^\n]*+)"
_DECLARATION_PATTERN = rf"""(?x){_SPDX_TAG_PATTERN}
    | (?:[Ll]icen[cs]ed | [Rr]eleased | [Dd]istributed | [Pp]ublished | [Aa]vailable) \s under \s
      (?:the \s)?+ (?:terms \s of \s (?:the \s)?+)?+ (?:[A-Z][\w.+-]*+ \s){{1,6}} [Ll]icen[cs]e \b (?!\s file)
    | [Ll]icen[cs]ed \s under \s (?:the \s)?+ (?!LICEN[CS]E | COPYING | README) [A-Z]{{3}}"""
_COMMENT_PATTERN = r"(?m)(?:^[ \t]*+(?://|#|--|;|%)[^\n]*+\n?)++|/\*(?s:.*?)(?:\*/|\z)|<!--(?s:.*?)(?:-->|\z)"
_PARAGRAPH_BREAK_PATTERN = r"\n[\s#*/;%-]*\n"
_SENTENCE_BREAK_PATTERN = r"\n|(?<=\.) "
# Tokens are words and version numbers. Articles are stop words because notices use them inconsistently.
_ARTICLE_PATTERN = "the|an?"
_TERM_PATTERN = rf"(?U)\b(?!(?:{_ARTICLE_PATTERN})\b)\p{{L}}+|[0-9]+(?:\.[0-9]+)?"
# Common word separators: whitespace and punctuation, plus any articles in between.
_WORD_SEPARATOR_PATTERN = rf"[\s,.;:!?]++(?:(?:{_ARTICLE_PATTERN})[\s,.;:!?]++)*+"


def _normalize_spelling(text: Column) -> Column:
    return replace(lower(text), lit("licence"), lit("license"))


def _build_prefilter_pattern(keys: Set[str]) -> str:
    """Build a regex that matches every normalized text containing a term in ``keys``, with few false positives.

    The first word of a bigram matches unless it is clearly followed by an unrelated word or the end of the text.
    """
    second_words = defaultdict(list)
    suffixes_by_initial = defaultdict(list)
    for first, _, second in (key.partition(" ") for key in sorted(keys)):
        second_words[first].append(re.escape(second))
    for first, next_words in second_words.items():
        mismatch_pattern = rf"{_WORD_SEPARATOR_PATTERN}(?:\z|(?!(?:{'|'.join(next_words)}|{_ARTICLE_PATTERN})(?!\p{{L}}))\p{{L}})"
        suffixes_by_initial[first[0]].append(
            re.escape(first[1:]) + ("" if first in keys else f"(?!{mismatch_pattern})")
        )
    branches_by_class = defaultdict(list)
    for initial, suffixes in suffixes_by_initial.items():
        branches_by_class["[0-9]" if initial in "0123456789" else r"\p{L}"].append(
            f"{initial}(?:{'|'.join(suffixes)})"
        )
    return "|".join(
        f"(?={char_class})(?<!{char_class})(?:{'|'.join(branches)})(?!{char_class})"
        for char_class, branches in branches_by_class.items()
    )


def _passages(text: Column, is_license_file: Column, keys: Set[str]) -> Column:
    """Extract the sentences, paragraphs and comments that pass the prefilter, plus the full text of a license file."""

    def matches_prefilter(passage: Column) -> Column:
        return _normalize_spelling(passage).rlike(_build_prefilter_pattern(keys))

    candidates = concat(
        split(text, _SENTENCE_BREAK_PATTERN),
        split(text, _PARAGRAPH_BREAK_PATTERN),
        regexp_extract_all(text, lit(_COMMENT_PATTERN), 0),
    )
    return array_union(
        when(
            matches_prefilter(text), F.filter(candidates, matches_prefilter)
        ).otherwise(array()),
        when(is_license_file, array(text)).otherwise(array()),
    )


def _has_license_declaration(text: Column) -> Column:
    """Return whether a text declares a license. The substring checks only serve to skip the regex for most texts."""
    return (text.contains("under") | text.contains("SPDX")) & text.rlike(
        _DECLARATION_PATTERN
    )


def extract_terms(text: Column) -> Column:
    """Tokenize a text into lowercase unigrams and bigrams."""

    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    return bind_once(
        regexp_extract_all(_normalize_spelling(text), lit(_TERM_PATTERN), 0),
        append_bigrams,
    )


def _term_frequencies(texts_df: DataFrame, *keys: str) -> DataFrame:
    terms_df = texts_df.select(*keys, explode(extract_terms(col("text"))).alias("term"))
    return terms_df.groupBy(*keys, "term").agg((1 + log(F.count("*"))).alias("tf"))


def _idf(document_frequency: Column, templates: int) -> Column:
    return log((templates + 1) / (document_frequency + 1)) + 1


def _build_inverted_index(templates: DataFrame, count: int) -> DataFrame:
    """Return each ``term`` with its ``idf`` and postings, which hold its weight and the vector norm per template."""
    tf_df = _term_frequencies(templates, "template", "license")
    tfidf_df = tf_df.withColumn(
        "idf", _idf(F.count("*").over(Window.partitionBy("term")), count)
    )
    norm = sqrt(F.sum(expr("pow(tf * idf, 2)")).over(Window.partitionBy("template")))
    posting = expr(
        "struct(template, license, template_norm, tf * idf AS template_weight)"
    )
    return (
        tfidf_df.withColumn("template_norm", norm)
        .groupBy("term", "idf")
        .agg(collect_list(posting).alias("hits"))
    )


def _assign_template_ids(templates: DataFrame) -> tuple[DataFrame, int]:
    """Return the deduplicated templates, each with an ID in ``template``, and their count."""
    templates = templates.toDF("license", "text").dropna().distinct()
    count, total_chars = templates.selectExpr(
        "count(*)", "coalesce(sum(length(license || text)), 0)"
    ).first()
    if total_chars > MAX_TEMPLATE_CHARS:
        raise TooLargeError(
            f"the templates have more than {MAX_TEMPLATE_CHARS:,} characters"
        )
    return (
        templates.withColumn("template", xxhash64("license", "text")).coalesce(1),
        count,
    )


def _select_prefilter_terms(
    templates: DataFrame, min_similarity: float, texts_df: DataFrame
) -> set[str]:
    """Select terms such that a passage must contain at least one to reach ``min_similarity`` with any template.

    By the Cauchy-Schwarz inequality, cosine similarity is at most the norm of the template's unit vector restricted
    to the shared terms. Terms are therefore pruned while their combined norm stays below the threshold in every
    template, and the rest are selected. Any pruning order is correct. Terms whose words are common in a sample of
    ``texts_df`` are pruned first, which leaves fewer passages to score.
    """
    sample_rows = texts_df.select(substring("text", 1, _GLIMPSE_CHARS)).take(
        _GLIMPSE_ROWS
    )
    word_counts = Counter(
        word for (prefix,) in sample_rows for word in re.findall(r"\w+", prefix.lower())
    )
    total = word_counts.total() + 1

    def rarity_key(term: str) -> tuple[float, int, str]:
        return (
            math.prod(total / (word_counts[word] + 1) for word in term.split(" ")),
            len(term),
            term,
        )

    postings = dict(
        _build_inverted_index(*_assign_template_ids(templates)).drop("idf").collect()
    )
    selected_terms = set()
    pruned_sq_norms = defaultdict(float)
    for term in sorted(postings, key=rarity_key):
        sq_norms = {
            p.template: pruned_sq_norms[p.template]
            + (p.template_weight / p.template_norm) ** 2
            for p in postings[term]
        }
        if math.sqrt(max(sq_norms.values())) >= min_similarity - _ROUNDING_TOLERANCE:
            selected_terms.add(term)
        else:
            pruned_sq_norms.update(sq_norms)
    return selected_terms


def find_closest_templates(passages_df: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the closest template's ``license``, ``similarity`` and ``template_norm`` per ``digest`` of a ``text``.

    Passages are repartitioned by digest once and their terms stay in that partition, so terms are never used as a
    shuffle join key. Out-of-vocabulary terms get the maximum IDF weight and lower the similarity.
    """
    templates_with_ids, count = _assign_template_ids(templates)
    postings_df = broadcast(
        materialize(_build_inverted_index(templates_with_ids, count), "postings")
    )

    # Exploding terms and postings multiplies the row count about 100x, so small partitions must not be coalesced.
    num_partitions = int(
        passages_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_df = (
        passages_df.select("digest", "text")
        .distinct()
        .repartition(num_partitions, "digest")
    )
    terms_df = _term_frequencies(distinct_df, "digest").join(
        postings_df, "term", "left"
    )
    weight = col("tf") * coalesce("idf", _idf(lit(0), count))
    # Count each term's squared weight only for its first posting, so a passage's sums add up to its squared norm.
    exploded_df = terms_df.select(
        "digest", weight.alias("weight"), posexplode_outer("hits").alias("place", "hit")
    )
    scores_df = exploded_df.groupBy(
        "digest", "hit.template", "hit.license", "hit.template_norm"
    ).agg(
        expr("sum(weight * hit.template_weight / hit.template_norm) AS product"),
        expr("sum(if(place > 0, 0, weight * weight)) AS squares"),
    )
    sort_key = "struct(isnull(product), round(-product, 9), license, template)"
    best_df = scores_df.groupBy("digest").agg(
        expr(f"min_by(struct(license, product, template_norm), {sort_key}) AS best"),
        expr("sqrt(sum(squares)) AS norm"),
    )
    similarity = "round(best.product / norm, 9) AS similarity"
    return best_df.filter("best.product IS NOT NULL").selectExpr(
        "digest", "best.license", similarity, "best.template_norm"
    )


def _detect_file_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the match with the largest weighted overlap per ``file``. Any grant outranks "All rights reserved".

    SPDX tags are authoritative, so a tagged passage can only match a license named in its tag.
    """
    passages_df = files.select("file", explode("passages").alias("text"))
    passages_df = passages_df.withColumn("digest", unhex(sha2("text", 256)))
    matches_df = find_closest_templates(passages_df, templates).filter(
        col("similarity") >= min_similarity
    )
    tagged_df = passages_df.withColumn(
        "tag", lower(regexp_extract("text", _SPDX_TAG_PATTERN, 1))
    ).drop("text")
    joined_df = adaptive_left_join(
        tagged_df, materialize(matches_df, "notices"), "digest", spread=col("file")
    )
    sort_key = struct(
        (col("license") == ALL_RIGHTS_RESERVED).alias("reserved"),
        F.round(-col("similarity") * col("template_norm"), 6).alias("evidence"),
        "license",
        "similarity",
    )
    valid_df = joined_df.filter(
        "license IS NOT NULL AND (tag = '' OR contains(tag, lower(license)))"
    )
    return valid_df.groupBy("file").agg(F.min(sort_key).alias("own"))


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Return the ``nearest`` license file in or above each ``repo`` and ``folder``, omitting folders with none."""
    best_license_file = expr(
        "min(struct(isnull(own) AS unrecognised, own, path)) AS nearest"
    )
    license_files_df = (
        files.filter("is_license_file")
        .groupBy("repo", col("folder").alias("ancestor"))
        .agg(best_license_file)
    )
    ancestors = expr(
        "explode(transform(sequence(0, size(folder)), depth -> slice(folder, 1, depth))) AS ancestor"
    )
    ancestors_df = (
        files.select("repo", "folder")
        .dropna(subset="folder")
        .distinct()
        .select("*", ancestors)
    )
    joined_df = adaptive_left_join(
        ancestors_df,
        materialize(license_files_df, "license-files"),
        "repo",
        "ancestor",
        spread=col("folder"),
    )
    nearest = expr("max_by(nearest, size(ancestor)) AS nearest")
    return (
        joined_df.filter("nearest IS NOT NULL").groupBy("repo", "folder").agg(nearest)
    )


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    *,
    min_similarity: float = MIN_SIMILARITY,
    id_column: str = "doc_id",
    repo: str = "repo",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Return each row's ID, ``repo``, ``path``, ``license``, ``similarity``, ``inherited`` and ``license_path``.

    ``templates`` has two columns: a license identifier and a template text.
    A notice anywhere in the file takes precedence; if it declares a license that has no template, the result is
    ``NOASSERTION``. Otherwise the file inherits from the nearest license file in its folder or an ancestor. If that
    matches no template, the result is also ``NOASSERTION``, with no fallback to higher folders. With neither a notice
    nor a license file, the license is null. Any grant, declared or inherited, overrides a bare "All rights reserved".
    Ties are broken by license name, then by path.

    Null or empty text declares no license, files without a path inherit none, and a null repository is treated like
    any other. Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    templates = (
        build_standard_templates(files.sparkSession)
        if templates is None
        else templates.toDF("license", "text")
    )
    prefilter_terms = _select_prefilter_terms(
        templates, min_similarity, files.select(null_to_empty(text).alias("text"))
    )
    path_parts = F.filter(split(named(path), "/"), lambda part: ~part.isin("", "."))
    is_license_file = coalesce(
        try_element_at(path_parts, lit(-1)).rlike(LICENSE_FILE_PATTERN), lit(False)
    )
    scanned_df = files.select(
        monotonically_increasing_id().alias("file"),
        named(id_column).alias("id"),
        named(repo).alias("repo"),
        named(path).alias("path"),
        when(size(path_parts) > 0, F.slice(path_parts, 1, size(path_parts) - 1)).alias(
            "folder"
        ),
        is_license_file.alias("is_license_file"),
        _has_license_declaration(null_to_empty(text)).alias("declares"),
        _passages(null_to_empty(text), is_license_file, prefilter_terms).alias(
            "passages"
        ),
    )
    scanned_df = materialize(scanned_df, "passages")
    file_licenses_df = _detect_file_licenses(scanned_df, templates, min_similarity)
    detected_df = adaptive_left_join(
        scanned_df.drop("passages"),
        materialize(file_licenses_df, "own-licenses"),
        "file",
    )
    detected_df = detected_df.withColumn(
        "own", expr("if(own.reserved AND declares, NULL, own)")
    )
    with_nearest_df = adaptive_left_join(
        detected_df,
        materialize(_find_nearest_license_files(detected_df), "folders"),
        "repo",
        "folder",
        spread=col("file"),
    )
    uses_own_license = "declares OR NOT own.reserved OR own.reserved AND nearest.own.reserved IS NOT FALSE"
    resolved_df = with_nearest_df.selectExpr(
        "*",
        f"if({uses_own_license}, struct(own, path), struct(nearest.own, nearest.path)) AS by",
    )
    return resolved_df.select(
        col("id").alias(id_column),
        "repo",
        "path",
        coalesce(
            "by.own.license",
            when(expr("declares OR nearest IS NOT NULL"), UNKNOWN_LICENSE),
        ).alias("license"),
        col("by.own.similarity").alias("similarity"),
        expr("(by.path <> path) IS TRUE AS inherited"),
        col("by.path").alias("license_path"),
    )
