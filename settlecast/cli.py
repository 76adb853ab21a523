"""Command-line interface: one subcommand per job, with job parameters exposed as options."""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from settlecast.errors import SettlecastError
from settlecast.models import spaces
from settlecast.models.search import SearchSpace
from settlecast.plans import (
    aggregate,
    baseline,
    benchmarks,
    deploy,
    encode,
    fine_tune,
    forecast_run,
    forecasts,
    ingest,
    raw_to_report,
    refresh,
    score,
    studies,
    sweeps,
    train,
    tune,
    validate,
)
from settlecast.queries import catalog
from settlecast.session import build_session
from settlecast.streaming import archive, features, overlay, scoreboard, trajectories

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "query": catalog.run_query,
    "raw-to-report": raw_to_report.raw_to_report,
    "run-forecasts": forecast_run.run_forecasts,
    "check-categories": ingest.check_categories,
    "check-market-files": ingest.check_market_files,
    "load-trades": ingest.load_trades,
    "conform-second-markets": ingest.conform_second_markets,
    "conform-second-trades": ingest.conform_second_trades,
    "build-summary": aggregate.build_summary,
    "build-second-summary": aggregate.build_second_summary,
    "build-trajectory": aggregate.build_trajectory,
    "merge-updates": refresh.merge_updates,
    "refresh-summary": refresh.refresh_summary,
    "validate-and-split": validate.validate_and_split,
    "check-tables": validate.check_tables,
    "evaluate-baseline": baseline.evaluate_baseline,
    "evaluate-forecasts": forecasts.evaluate_forecasts,
    "recalibrate-forecasts": forecasts.recalibrate_forecasts,
    "build-tabular-features": encode.build_tabular_features,
    "build-prefix-features": encode.build_prefix_features,
    "build-sequence-features": encode.build_sequence_features,
    "build-title-vocabulary": encode.build_title_vocabulary,
    "build-title-embeddings": encode.build_title_embeddings,
    "train-logistic": train.train_logistic,
    "train-summary-scorer": train.train_summary_scorer,
    "train-forest": train.train_forest,
    "train-boosted": train.train_boosted,
    "train-feedforward": train.train_feedforward,
    "train-sequence-network": train.train_sequence_network,
    "trace-sequence-training": train.trace_sequence_training,
    "fine-tune-sequence-network": fine_tune.fine_tune_sequence_network,
    "list-boosted-nodes": train.list_boosted_nodes,
    "rank-tree-features": train.rank_tree_features,
    "tune-logistic": tune.tune_logistic,
    "tune-forest": tune.tune_forest,
    "tune-boosted": tune.tune_boosted,
    "trace-boosting": tune.trace_boosting,
    "tune-sequence-network": tune.tune_sequence_network,
    "score-summary": score.score_summary,
    "score-prefixes": score.score_prefixes,
    "score-sequences": score.score_sequences,
    "publish-trees": deploy.publish_trees,
    "backtest-trees": deploy.backtest_trees,
    "explain-trees": deploy.explain_trees,
    "benchmark-tabular": benchmarks.benchmark_tabular,
    "benchmark-feedforward": benchmarks.benchmark_feedforward,
    "sweep-prefixes-logistic": partial(
        sweeps.sweep_prefixes, space=spaces.LOGISTIC_SPACE
    ),
    "sweep-prefixes-forest": partial(sweeps.sweep_prefixes, space=spaces.FOREST_SPACE),
    "sweep-prefixes-boosted": partial(
        sweeps.sweep_prefixes, space=spaces.BOOSTED_SPACE
    ),
    "sweep-knowledge-cutoffs": sweeps.sweep_knowledge_cutoffs,
    "sweep-sequence-lengths": sweeps.sweep_sequence_lengths,
    "sweep-pos-weights": sweeps.sweep_pos_weights,
    "study-feature-sets": studies.study_feature_sets,
    "study-class-weighting": studies.study_class_weighting,
    "study-venue-transfer": studies.study_venue_transfer,
    "stream-features": features.stream_features,
    "stream-model-deltas": features.stream_model_deltas,
    "stream-overlay": overlay.stream_overlay,
    "stream-trajectories": trajectories.stream_trajectories,
    "stream-trade-archive": archive.stream_trade_archive,
    "stream-scoreboard": scoreboard.stream_scoreboard,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if none is provided."""
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    n_rows_to_show = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("settlecast").setLevel(logging.INFO)
    try:
        result_df = job(spark or build_session(), **options)
        if n_rows_to_show:
            result_df.show(n_rows_to_show, truncate=40)
    except SettlecastError as error:
        print(f"settlecast: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from each job's signature and docstring."""
    parser = argparse.ArgumentParser(
        "settlecast", description="Prediction-market analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(getattr(job, "func", job)).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _session, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_kwargs(parameter)
            )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
    return parser


def _argparse_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    default = parameter.default
    annotation = parameter.annotation
    if default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": default, "help": f"default: {default}"}
    if dataclasses.is_dataclass(default):
        return kwargs | {"type": partial(_apply_overrides, default), "metavar": "JSON"}
    if Mapping in map(typing.get_origin, (annotation, *typing.get_args(annotation))):
        return kwargs | {"type": json.loads, "metavar": "JSON"}
    if typing.get_origin(annotation) is Sequence:
        return kwargs | {"type": typing.get_args(annotation)[0], "nargs": "+"}
    return kwargs | {"type": annotation if annotation in (int, float) else str}


def _apply_overrides(settings: Any, changes: str) -> Any:
    """Return a copy of a settings dataclass with the JSON overrides in ``changes`` applied."""
    replace_fn = (
        SearchSpace.with_values
        if isinstance(settings, SearchSpace)
        else dataclasses.replace
    )
    try:
        return replace_fn(settings, **json.loads(changes))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
