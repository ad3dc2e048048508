"""Clean listing exports, fit quantile models of price, and use them."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tauline.jobs import clean, fit
from tauline.listings import (
    CATEGORICAL_FEATURES,
    EXPORT_FORMAT,
    NUMERIC_PRICE_MODEL,
    PRICE_MODEL,
    SCHEMA,
    TAUS,
)
from tauline.operators import records, scoring
from tauline.operators.exact_fit import validate_taus
from tauline.operators.model_set import ModelSet
from tauline.operators.prepare import project_columns
from tauline.operators.regression import Pilot, UnfittableError
from tauline.operators.sampling import DEFAULT_SEED
from tauline.operators.screening import ConvergenceError
from tauline.plans.materialize import staged
from tauline.queries import (
    categories,
    cleaning,
    fits,
    ingest,
    preparation,
    profiling,
    scores,
    streams,
    study,
    updates,
)
from tauline.session import get_or_create_session
from tauline.sources.archives import read_zip_files
from tauline.sources.csv_files import read_csv
from tauline.sources.model_store import load_models
from tauline.sources.versions import latest_version_path, publish

QUERY_MODULES = (
    ingest,
    cleaning,
    profiling,
    preparation,
    categories,
    updates,
    fits,
    scores,
    study,
    streams,
)
MAX_DISPLAY_ROWS = 300


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return
    spark = get_or_create_session(f"tauline {options.command}")
    try:
        options.run(spark, options).show(MAX_DISPLAY_ROWS, truncate=200)
    except (UnfittableError, ConvergenceError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in query functions, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def _clean(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn zipped exports into clean CSV files. Archives that are done already are skipped."""
    clean.clean_archives(
        read_zip_files(spark, options.input),
        EXPORT_FORMAT,
        options.output,
        options.commit_every,
    )
    problem_expr = (
        "IF(problem IS NULL, '', concat(file_name, ': ', problem)) AS problem"
    )
    ledger = clean.read_ledger(spark, options.output).selectExpr(
        "status", problem_expr, "1 AS archives", "n_kept", "n_bad"
    )
    return (
        ledger.groupBy("status", "problem")
        .sum()
        .toDF(*ledger.columns)
        .orderBy("status", "problem")
    )


def _fit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit, test and save the price model at one or more quantile levels."""
    formula = replace(
        PRICE_MODEL, categories=options.categories, intercept=not options.no_intercept
    )
    listings = _read_listings(spark, options, formula.columns)
    model = (
        fit.load_design(spark, formula, options.preparation)
        if options.preparation
        else formula
    )
    job = fit.sweep if options.resume else fit.fit_and_save
    pilot_config = Pilot(options.pilot_fraction, options.seed)
    models_df = job(
        listings, model, options.tau, options.output, pilot_config, options.asymptotic
    )
    return records.coefficient_table(models_df.orderBy("tau")).drop("model_id")


def _fit_exact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit and save the price model with the least possible loss on all rows."""
    listings = _read_listings(spark, options, PRICE_MODEL.columns)
    models_df = fit.fit_exactly_and_save(
        listings, PRICE_MODEL, options.tau, options.output
    )
    return records.coefficient_table(models_df.orderBy("tau")).select(
        "tau", "term", "beta", "loss", "n_rows"
    )


def _fit_each(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit and save a separate model, without categories, for every clean CSV file."""
    listings = read_csv(spark, options.input, SCHEMA, with_file=True)
    projected_df = staged(
        project_columns(
            listings, ["file_id", "file_name", *NUMERIC_PRICE_MODEL.columns]
        )
    )
    files_df = publish(
        projected_df.selectExpr("file_id AS model_id", "file_name").distinct(),
        f"{options.output}/files",
    )
    models_df = fit.fit_each_and_save(
        projected_df,
        NUMERIC_PRICE_MODEL,
        options.tau,
        "file_id",
        options.output,
        options.seed,
    )
    return models_df.join(files_df, "model_id").select(
        "file_name", "model_id", "tau", "n_rows", "loss"
    )


def _summary(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the newest saved coefficients and p-values, one column per quantile level."""
    models_df = load_models(spark, f"{options.fitted}/models")
    return records.coefficients_by_quantile(models_df, options.tau).orderBy("term")


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write each listing's fitted price quantiles under the newest saved models."""
    models = ModelSet.from_records(
        records.get_latest_models(load_models(spark, f"{options.fitted}/models"))
    )
    bands = scoring.quantile_bands(_read_listings(spark, options), models)
    columns = ["listing_id", "price", *scoring.band_column_names(models), "crossed"]
    return publish(project_columns(bands, columns), options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made queries on a folder of tables."""
    result = get_named_queries()[options.name](spark, options.data)
    return publish(result, options.output) if options.output else result


def _read_listings(
    spark: SparkSession, options: argparse.Namespace, staged_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the input listings. For text formats, select and stage any ``staged_columns`` to avoid reparsing."""
    if options.format == "intake":
        listings = reduce(
            DataFrame.union,
            (clean.read_clean_rows(spark, path, SCHEMA) for path in options.input),
        )
    elif options.format == "csv":
        listings = read_csv(
            spark,
            [latest_version_path(spark, path) for path in options.input],
            SCHEMA,
            options.multi_line,
        )
    else:
        return spark.read.schema(SCHEMA).parquet(
            *(latest_version_path(spark, path) for path in options.input)
        )
    return (
        staged(project_columns(listings, staged_columns))
        if staged_columns
        else listings
    )


def _quantile_level(text: str) -> float:
    try:
        return validate_taus([float(text)])[0]
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    format_help = "Parquet or headed CSV with the 48 clean columns, or the output folder of the clean command"
    shared_options = {
        "input": {"nargs": "+", "help": "files or folders"},
        "--output": {"required": True, "help": "folder to write to"},
        "--fitted": {"required": True, "help": "output folder of a fit"},
        "--format": {
            "choices": ["parquet", "csv", "intake"],
            "default": "parquet",
            "help": format_help,
        },
        "--multi-line": {
            "action": "store_true",
            "help": "allow line breaks inside quoted CSV fields",
        },
        "--tau": {
            "nargs": "+",
            "type": _quantile_level,
            "default": [0.5],
            "help": "quantile levels",
        },
        "--seed": {
            "type": int,
            "default": DEFAULT_SEED,
            "help": "seed of the pilot sample",
        },
    }
    listing_options = ["input", "--format", "--multi-line", "--output"]
    parser = argparse.ArgumentParser(prog="tauline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **shared_options[option])
        return subparser

    clean_parser = add_command("clean", _clean, "input", "--output")
    clean_parser.add_argument(
        "--commit-every",
        type=int,
        metavar="N",
        help="save progress after every N archives",
    )
    clean_parser.set_defaults(commit_every=clean.ARCHIVES_PER_SLICE)
    fit_parser = add_command("fit", _fit, *listing_options, "--tau", "--seed")
    fit_parser.add_argument(
        "--pilot-fraction",
        type=float,
        nargs="?",
        const=0.01,
        help="default: sqrt(N) ln(N) rows",
    )
    fit_parser.add_argument(
        "--preparation",
        help="output folder of an earlier fit whose statistics and levels to reuse",
    )
    fit_parser.add_argument(
        "--no-intercept",
        action="store_true",
        help="keep every level in place of an intercept",
    )
    fit_parser.add_argument(
        "--categories",
        nargs="*",
        choices=CATEGORICAL_FEATURES,
        default=CATEGORICAL_FEATURES,
        metavar="COLUMN",
    )
    fit_parser.add_argument(
        "--asymptotic",
        action="store_true",
        help="report the covariance of sqrt(N) * beta",
    )
    fit_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the levels that the output already holds",
    )
    add_command("fit-exact", _fit_exact, *listing_options, "--tau")
    add_command("fit-each", _fit_each, "input", "--output", "--tau", "--seed")
    add_command("summary", _summary, "--fitted", "--tau").set_defaults(tau=TAUS)
    add_command("score", _score, *listing_options, "--fitted")
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=get_named_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder that holds the tables"
    )
    query_parser.add_argument("--output", help="folder to publish the result in")
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
