"""Command-line interface for the file-based jobs: ``python -m lexweave JOB --help``.

On a cluster, pass this file to ``spark-submit`` and ship the package with ``--py-files``.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from lexweave.jobs import bayes, graph, intake, logistic, phrases
from lexweave.operators.graph.push import RandomWalk
from lexweave.operators.logistic.training import Hyperparameters
from lexweave.operators.phrases.scoring import Weights
from lexweave.session import session_builder

FLAGS = {
    "--drop-malformed": "skip malformed input lines instead of failing",
    "--replace": "replace an earlier output in the output folder",
    "--reuse": "keep the model tables that an earlier run stored completely",
    "--numbered": "each document line has its line number as a fourth field",
}


def _run_logistic_job(
    job,
    spark: SparkSession,
    buckets: int,
    rate: float,
    l2: float,
    epochs: int,
    **others,
):
    return job(spark, settings=Hyperparameters(buckets, rate, l2, epochs), **others)


def _run_logistic_stream(spark: SparkSession, **others):
    _run_logistic_job(
        logistic.follow_lines_job, spark, epochs=1, **others
    ).awaitTermination()


def _run_phrases_job(
    spark: SparkSession, phraseness: float, informativeness: float, **others
):
    return phrases.year_job(
        spark, weights=Weights(phraseness, informativeness), **others
    )


def _run_phrases_by_year_job(
    spark: SparkSession, years: list[tuple[int, Weights]], **others
):
    return phrases.years_job(spark, dict(years), **others)


def _run_walk_job(
    job, spark: SparkSession, alpha: float, epsilon: float, max_steps: int, **others
):
    return job(spark, walk=RandomWalk(alpha, epsilon, max_steps), **others)


def _run_pagerank_job(spark: SparkSession, alpha: float, max_steps: int, **others):
    return graph.pagerank_job(
        spark, walk=RandomWalk(alpha, max_steps=max_steps), **others
    )


def weighted_year(text: str) -> tuple[int, Weights]:
    year, phraseness, informativeness = text.split(":")
    return int(year), Weights(float(phraseness), float(informativeness))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lexweave")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, run, summary: str, paths: str, flags: str
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(name, help=summary, description=summary)
        job_parser.set_defaults(run=run)
        for path in paths.split():
            job_parser.add_argument(path)
        for flag in flags.split():
            job_parser.add_argument(flag, action="store_true", help=FLAGS[flag])
        return job_parser

    common_flags = "--drop-malformed --replace"
    phrase_paths = "unigrams bigrams stop_words output"

    summary = "set malformed lines aside with a reason"
    add_job(
        "quarantine",
        intake.quarantine_job,
        summary,
        "landing accepted quarantine",
        "--replace",
    )

    job_parser = add_job(
        "bayes-count",
        bayes.count_job,
        "count Naive Bayes events",
        "documents output",
        common_flags,
    )
    job_parser.add_argument("--n-files", type=int, help="number of output files")

    summary = "store written event counts as a typed table"
    add_job(
        "bayes-load-counts",
        bayes.load_counts_job,
        summary,
        "counts output",
        "--drop-malformed",
    )

    summary = "train Naive Bayes and label test documents"
    add_job(
        "bayes",
        bayes.classify_job,
        summary,
        "train test output",
        "--drop-malformed --reuse",
    )

    summary = "train logistic classifiers and label test documents"
    run = partial(_run_logistic_job, logistic.classify_job)
    classify_parser = add_job(
        "logistic", run, summary, "train test output", f"{common_flags} --numbered"
    )
    summary = "train logistic classifiers and store them with their likelihood trace"
    run = partial(_run_logistic_job, logistic.train_job)
    train_parser = add_job(
        "logistic-train", run, summary, "train output", "--drop-malformed --numbered"
    )
    summary = "train logistic classifiers on arriving lines"
    stream_parser = add_job(
        "logistic-stream",
        _run_logistic_stream,
        summary,
        "landing state",
        "--drop-malformed",
    )
    stream_parser.add_argument(
        "--documents-per-epoch", type=int, default=logistic.DOCUMENTS_PER_EPOCH
    )
    stream_parser.add_argument(
        "--interval", help="keep looking for files this often, as in '1 minute'"
    )
    for job_parser in (classify_parser, train_parser, stream_parser):
        job_parser.add_argument(
            "--labels", nargs="+", required=True, help="the labels, in output order"
        )
        job_parser.add_argument(
            "--buckets", type=int, default=Hyperparameters.n_buckets
        )
        job_parser.add_argument("--rate", type=float, default=Hyperparameters.rate)
        job_parser.add_argument("--l2", type=float, default=Hyperparameters.l2)
    for job_parser in (classify_parser, train_parser):
        job_parser.add_argument("--epochs", type=int, default=Hyperparameters.epochs)

    job_parser = add_job(
        "phrases",
        _run_phrases_job,
        "find a year's key phrases",
        phrase_paths,
        common_flags,
    )
    job_parser.add_argument("--year", type=int, required=True)
    job_parser.add_argument("--phraseness", type=float, default=Weights.phraseness)
    job_parser.add_argument(
        "--informativeness", type=float, default=Weights.informativeness
    )
    job_parser.add_argument("--n-phrases", type=int, default=10)

    job_parser = add_job(
        "phrases-by-year",
        _run_phrases_by_year_job,
        "find several years' key phrases",
        phrase_paths,
        common_flags,
    )
    metavar = "YEAR:PHRASENESS:INFORMATIVENESS"
    job_parser.add_argument(
        "--years", nargs="+", type=weighted_year, required=True, metavar=metavar
    )
    job_parser.add_argument(
        "--topic-words", help="a file of words that each get lists of their own"
    )
    job_parser.add_argument("--n-phrases", type=int, default=50)

    run = partial(_run_walk_job, graph.community_job)
    community_parser = add_job(
        "community",
        run,
        "find a page's community",
        "graph start_node output",
        common_flags,
    )
    community_parser.add_argument("--max-volume", type=int)
    summary, run = "cut out the graph around some pages", partial(
        _run_walk_job, graph.sample_job
    )
    sample_parser = add_job(
        "sample-graph", run, summary, "graph output", "--drop-malformed"
    )
    sample_parser.add_argument("--start-nodes", nargs="+", required=True)
    for job_parser in (community_parser, sample_parser):
        job_parser.add_argument("--alpha", type=float, default=RandomWalk.alpha)
        job_parser.add_argument("--epsilon", type=float, default=RandomWalk.epsilon)
        job_parser.add_argument("--max-steps", type=int, default=RandomWalk.max_steps)

    job_parser = add_job(
        "pagerank", _run_pagerank_job, "rank all pages", "graph output", common_flags
    )
    job_parser.add_argument("--alpha", type=float, default=RandomWalk.alpha)
    job_parser.add_argument("--max-steps", type=int, default=RandomWalk.max_steps)
    job_parser.add_argument("--tolerance", type=float, default=1e-3)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    run = arguments.pop("run")
    run(SparkSession.getActiveSession() or session_builder().getOrCreate(), **arguments)


if __name__ == "__main__":
    main()
