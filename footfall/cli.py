"""Command-line interface with one subcommand per job, generated from the job's signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from footfall.jobs import (
    graph,
    ingest,
    itemsets,
    recommend,
    reviews,
    similarity,
    streams,
)
from footfall.scratch import temporary_scratch
from footfall.session import session_builder

JOBS = [
    reviews.profile_reviews,
    reviews.rank_states,
    reviews.export_state_ratings,
    ingest.load_reviews,
    ingest.load_ratings,
    ingest.load_interactions,
    ingest.rank_states_leniently,
    ingest.upsert_ratings,
    itemsets.mine_itemsets,
    itemsets.mine_active_itemsets,
    similarity.find_similar_businesses,
    similarity.sketch_businesses,
    recommend.predict_ratings,
    recommend.predict_blended,
    recommend.train_factors,
    recommend.update_factors,
    recommend.predict_from_factors,
    recommend.keep_dense_ratings,
    graph.link_users,
    graph.report_components,
    graph.score_links,
    graph.estimate_link_scores,
    graph.detect_communities,
    graph.detect_large_communities,
    graph.detect_overlapping_communities,
    streams.follow_profile,
    streams.follow_state_averages,
    streams.follow_daily_counts,
    streams.follow_latest_reviews,
    streams.follow_watched_sets,
    streams.follow_similar_businesses,
    streams.follow_user_links,
    streams.follow_requests,
]


def build_arg_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the parser. Keyword-only job parameters become options; the rest are positional."""
    parser = argparse.ArgumentParser(
        prog="footfall", description="Mine reviews and visits."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{_to_kebab_case(parameter.name)}",
                    type=parameter.annotation,
                    default=parameter.default,
                    help="default: %(default)r",
                )
            else:
                subparser.add_argument(parameter.name, type=parameter.annotation)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Run the selected job, then clean up its intermediate tables."""
    arguments = vars(build_arg_parser(jobs).parse_args(argv))
    job = arguments.pop("job")
    spark = session_builder(f"footfall {_to_kebab_case(job.__name__)}").getOrCreate()
    with temporary_scratch(spark):
        job(spark, **arguments)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
