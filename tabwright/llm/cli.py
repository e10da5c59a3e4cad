"""Apply one corpus operator to Parquet tables."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabwright.llm.chat import ChatFormatter
from tabwright.llm.columns import null_to_empty, word_count
from tabwright.llm.decontamination import Decontaminator
from tabwright.llm.digest_index import DigestIndex
from tabwright.llm.exact_dedup import ExactDedup, HistoricalCorpus
from tabwright.llm.hard_negatives import HardNegativeMiner
from tabwright.llm.html_text import extract_text
from tabwright.llm.licenses import scan_licenses
from tabwright.llm.mixing import mix, plan_mix, compute_source_sizes, with_weights
from tabwright.llm.periodic import PeriodicRunDetector
from tabwright.llm.quality import FalseRejectionGuarantee, QualityFilter
from tabwright.llm.sharding import write_shards
from tabwright.llm.simhash import SimHashDedup
from tabwright.llm.token_files import write_token_files
from tabwright.llm.url_filter import UrlModel, judge_urls
from tabwright.session import build_session
from tabwright.sources.storage import write_table

# An action returns the DataFrame to write, or None if it writes its own output format.
Action = Callable[[DataFrame, argparse.Namespace], DataFrame | None]


def _run_extract(pages: DataFrame, _: argparse.Namespace) -> DataFrame:
    return extract_text(pages).drop("html")


def _run_train_urls(labelled: DataFrame, args: argparse.Namespace) -> None:
    UrlModel.fit(labelled.select("url", "blocked")).save(args.output)


def _run_classify_urls(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    rules = pages.sparkSession.read.parquet(args.rules).select(
        "host", "path", "verdict"
    )
    return judge_urls(pages, UrlModel.load(pages.sparkSession, args.model), rules)


def _run_licenses(files: DataFrame, args: argparse.Namespace) -> DataFrame:
    templates = (
        files.sparkSession.read.parquet(args.templates).select("license", "text")
        if args.templates
        else None
    )
    return scan_licenses(files, templates)


def _run_quality(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    operator = QualityFilter(
        guarantee=FalseRejectionGuarantee(args.false_rejection, args.confidence),
        stratum=args.stratum,
    )
    labels = docs.sparkSession.read.parquet(args.labels).select("doc_id", "quality")
    return (
        operator.verdicts(docs, labels) if args.report else operator.keep(docs, labels)
    )


def _run_dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    operator = SimHashDedup(args.shingle_words, args.max_distance)
    return operator.groups(docs) if args.report else operator.keep(docs)


def _run_index_texts(docs: DataFrame, args: argparse.Namespace) -> None:
    ExactDedup().index(
        docs,
        args.output,
        DigestIndex.load(docs.sparkSession, args.earlier) if args.earlier else None,
    )


def _run_exact_dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    spark = docs.sparkSession
    operator = ExactDedup()
    history = None
    if args.history:
        history_docs = spark.read.parquet(*args.history)
        history = HistoricalCorpus(
            history_docs,
            (
                DigestIndex.load(spark, args.index)
                if args.index
                else operator.index(history_docs)
            ),
        )
    elif args.index:
        raise SystemExit(
            "an --index needs its --history, against which repeats are checked"
        )
    return (
        operator.verdicts(docs, history)
        if args.report
        else operator.keep(docs, history)
    )


def _run_collapse_runs(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    operator = PeriodicRunDetector(args.min_words, args.min_repeats)
    return (
        operator.annotate(docs).drop("text", "collapsed")
        if args.report
        else operator.collapse(docs)
    )


def _run_mine_negatives(embeddings: DataFrame, args: argparse.Namespace) -> DataFrame:
    return HardNegativeMiner(args.positives, args.negatives, *args.band).mine(
        embeddings, expr(args.anchors)
    )


def _run_decontaminate(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    operator = Decontaminator(args.min_match, args.min_coverage)
    benchmark = docs.sparkSession.read.parquet(args.benchmark).select("item_id", "text")
    return (
        operator.matches(docs, benchmark)
        if args.report
        else operator.keep(docs, benchmark)
    )


def _run_mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    weights = docs.sparkSession.read.parquet(args.weights).select("source", "weight")
    size = docs[args.size] if args.size else word_count(null_to_empty("text"))
    plan = plan_mix(
        with_weights(compute_source_sizes(docs, size), weights),
        args.share,
        args.max_repeats,
    )
    return mix(docs, plan, seed=args.seed, numbered=True)


def _run_shard(docs: DataFrame, args: argparse.Namespace) -> None:
    write_shards(docs, args.key, args.shards, args.output)


def _tokenize(docs: DataFrame, args: argparse.Namespace) -> None:
    write_token_files(
        docs, args.output, args.tokenizer, args.end_id, by_words=args.by_words
    )


def _run_chat(turns: DataFrame, args: argparse.Namespace) -> DataFrame:
    return ChatFormatter(
        args.tokenizer, loss_on_end=args.loss_on_end, max_bytes=args.max_bytes
    ).format(turns)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabwright.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Action, summary: str, columns: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument("--input", required=True, help=f"table with {columns}")
        subparser.add_argument("--output", required=True, help="folder for the result")
        return subparser

    add_command(
        "extract", _run_extract, "replace the html of pages by their main text", "html"
    )
    add_command(
        "train-urls",
        _run_train_urls,
        "train and save a model that scores URLs",
        "url and blocked",
    )
    urls = add_command(
        "judge-urls",
        _run_classify_urls,
        "allow or block URLs by rules and a model",
        "url",
    )
    urls.add_argument("--model", required=True, help="the output of train-urls")
    urls.add_argument(
        "--rules", required=True, help="table with host, path and verdict"
    )

    licenses = add_command(
        "licenses",
        _run_licenses,
        "find each file's licence",
        "doc_id, repo, path and text",
    )
    licenses.add_argument(
        "--templates",
        help="table with license and text, in place of the common licences",
    )

    quality = add_command(
        "quality",
        _run_quality,
        "drop junk by cutoffs that are certified on labels",
        "doc_id and text",
    )
    quality.add_argument(
        "--labels",
        required=True,
        help="table with doc_id and quality, which is 1 for good",
    )
    quality.add_argument(
        "--stratum",
        default=QualityFilter.stratum,
        help="column whose values get own cutoffs",
    )
    quality.add_argument(
        "--false-rejection", type=float, default=FalseRejectionGuarantee.false_rejection
    )
    quality.add_argument(
        "--confidence", type=float, default=FalseRejectionGuarantee.confidence
    )

    dedup = add_command(
        "dedup",
        _run_dedup,
        "keep one document of each group of near copies",
        "doc_id and text",
    )
    dedup.add_argument("--shingle-words", type=int, default=SimHashDedup.shingle_words)
    dedup.add_argument(
        "--max-distance", type=int, default=SimHashDedup.max_distance, help="in bits"
    )

    decontaminate = add_command(
        "decontaminate",
        _run_decontaminate,
        "drop documents that hold benchmark items",
        "doc_id and text",
    )
    decontaminate.add_argument(
        "--benchmark", required=True, help="table with item_id and text"
    )
    decontaminate.add_argument(
        "--min-match",
        type=int,
        default=Decontaminator.min_match,
        help="words in the shortest tile",
    )
    decontaminate.add_argument(
        "--min-coverage", type=float, default=Decontaminator.min_coverage
    )

    index = add_command(
        "index-texts",
        _run_index_texts,
        "index documents as the history of later ones",
        "doc_id and text",
    )
    index.add_argument(
        "--earlier", help="an index whose entries the new one takes over"
    )
    exact_dedup = add_command(
        "exact-dedup",
        _run_exact_dedup,
        "drop copies of other new and earlier documents",
        "doc_id and text",
    )
    exact_dedup.add_argument(
        "--history", nargs="+", help="tables of the earlier documents"
    )
    exact_dedup.add_argument(
        "--index",
        help="the output of index-texts for them; by default it is built anew",
    )

    collapse_runs = add_command(
        "collapse-runs",
        _run_collapse_runs,
        "cut loops of words down to their first period",
        "text",
    )
    collapse_runs.add_argument(
        "--min-words", type=int, default=PeriodicRunDetector.min_words
    )
    collapse_runs.add_argument(
        "--min-repeats", type=int, default=PeriodicRunDetector.min_repeats
    )
    for subparser in (quality, dedup, decontaminate, exact_dedup, collapse_runs):
        subparser.add_argument(
            "--report",
            action="store_true",
            help="write the findings, not the documents that stay",
        )

    mining = add_command(
        "mine-negatives",
        _run_mine_negatives,
        "find hard negatives",
        "vec_id, embedding and label",
    )
    mining.add_argument(
        "--anchors", required=True, help="SQL condition for the rows that are anchors"
    )
    mining.add_argument(
        "--positives", type=int, default=HardNegativeMiner.positives, help="per anchor"
    )
    mining.add_argument(
        "--negatives",
        type=int,
        default=HardNegativeMiner.negatives,
        help="per positive",
    )
    default_band = HardNegativeMiner.min_percent, HardNegativeMiner.max_percent
    mining.add_argument(
        "--band",
        type=int,
        nargs=2,
        default=default_band,
        help="least and most percent of a positive's score",
    )

    mixing = add_command(
        "mix",
        _run_mix,
        "repeat and thin sources to target weights",
        "doc_id, source and text",
    )
    mixing.add_argument("--weights", required=True, help="table with source and weight")
    mixing.add_argument(
        "--size",
        help="column with each document's tokens; by default its words are counted",
    )
    mixing.add_argument(
        "--share",
        type=float,
        default=1.0,
        help="size of the mix as a multiple of the input's",
    )
    mixing.add_argument("--max-repeats", type=float, default=3.0)
    mixing.add_argument("--seed", type=int, default=42)

    shard = add_command(
        "shard",
        _run_shard,
        "write rows into shards that are stable when more are added",
        "the key",
    )
    shard.add_argument("--shards", type=int, required=True)
    shard.add_argument("--key", default="doc_id")

    tokenize = add_command(
        "tokenize", _tokenize, "write documents as token files", "doc_id and text"
    )
    chat = add_command(
        "chat",
        _run_chat,
        "format conversations with loss masks",
        "conv_id, turn, role and text",
    )
    for subparser in (tokenize, chat):
        subparser.add_argument(
            "--tokenizer", required=True, help="a JSON file of the tokenizers library"
        )
    tokenize.add_argument(
        "--end-id", type=int, required=True, help="the id that follows each document"
    )
    tokenize.add_argument(
        "--by-words",
        action="store_true",
        help="faster, for tokenizers that drop white space",
    )
    chat.add_argument(
        "--loss-on-end",
        action="store_true",
        help="also learn the marker that ends a turn",
    )
    chat.add_argument(
        "--max-bytes",
        type=int,
        help="cut longer conversations into pieces; by default none is cut",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result_df = args.action(build_session().read.parquet(args.input), args)
    if result_df is not None:
        write_table(result_df, args.output)
