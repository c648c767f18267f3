"""The command line: one subcommand for each job that a scheduler would run."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillhouse import queries
from tillhouse.functions.dates import GRAINS
from tillhouse.operators import run_log
from tillhouse.operators.metrics import METRICS, metric_query
from tillhouse.operators.staging import DRINK_TYPE, FOOD_TYPE, stage_products
from tillhouse.plans import layers
from tillhouse.plans.csv_loads import load_csv_files, log_csv_load
from tillhouse.plans.fact_loads import repair_facts
from tillhouse.plans.quarantine import build_clean_facts
from tillhouse.plans.runs import RETENTION_DAYS, Run, build_step_report
from tillhouse.plans.warehouse import Warehouse
from tillhouse.recommenders.hybrid import TUNED_WEIGHTS, Weights
from tillhouse.recommenders.requests import TOP_N
from tillhouse.recommenders.suite import METHODS, OPTIONAL_MODELS, Recommenders
from tillhouse.session import build_session, create_local_dataframe
from tillhouse.sources import schemas
from tillhouse.sources.csv_files import read_csv_lines
from tillhouse.sources.landing import RawTables, input_path
from tillhouse.streaming.csv_ingest import CsvIngest
from tillhouse.streaming.items import CoPurchaseCounts, ItemFacts
from tillhouse.streaming.job_health import JobHealth
from tillhouse.streaming.orders import DailyRevenue, LatestOrders, OrderChecks
from tillhouse.streaming.recommendations import Recommendations

LOG_REPORTS = {
    "history": run_log.history,
    "recent": run_log.recent_runs,
    "failed": run_log.failed_runs,
    "flags": run_log.status_flags,
    "summary": run_log.performance_summary,
    "quantiles": run_log.duration_quantiles,
}
# Each streaming job, the tables it follows and the staging views it looks rows up in.
STREAM_JOBS = {
    "csv_ingest": (CsvIngest, ["csv_lines"], []),
    "latest_orders": (LatestOrders, ["raw_orders"], []),
    "daily_revenue": (DailyRevenue, ["raw_orders"], []),
    "order_checks": (OrderChecks, ["raw_orders"], ["customers"]),
    "item_facts": (ItemFacts, ["raw_items", "raw_orders"], ["products", "supplies"]),
    "co_purchases": (CoPurchaseCounts, ["raw_items"], ["products"]),
    "job_health": (JobHealth, ["job_run_log"], []),
    "recommendations": (Recommendations, ["rec_requests"], []),
}
_MAX_DISPLAY_ROWS = 100

# A command returns its exit status, or None for success.
Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return (
        args.command(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
        or 0
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the warehouse's layers in order. Exits with 1 if a check fails."""
    source = RawTables.in_folder(spark, args.source) if args.source else None
    run = Run(
        full_refresh=args.full_refresh,
        warn_only=args.warn_only,
        target_name=args.target,
    )
    steps = layers.refresh(_warehouse(spark, args), source, run, args.layers)
    _write_or_show(build_step_report(spark, steps), args)
    return int(layers.has_failed_check(steps))


def load_csv(spark: SparkSession, args: argparse.Namespace) -> int:
    """Replace the raw tables that a folder has CSV files for. Exits with 1 if a file is rejected."""
    warehouse = _warehouse(spark, args)
    run = Run(target_name=args.target)
    lines = read_csv_lines(spark, args.files)
    named = (
        lines.select("table_name")
        .filter(lines.table_name.isin(*schemas.RAW_TABLES))
        .distinct()
    )
    tables = [row.table_name for row in named.collect()]
    if not tables:
        raise SystemExit(
            f"{args.files} holds no CSV file for any of {', '.join(schemas.RAW_TABLES)}"
        )
    report = load_csv_files(warehouse, lines, run, enabled=args.enable, tables=tables)
    if args.enable:
        log_csv_load(warehouse, report, run)
    _write_or_show(report, args)
    return int(not report.filter("status = 'error'").isEmpty())


def load_untyped(spark: SparkSession, args: argparse.Namespace) -> int:
    """Store CSV files under their own columns and inferred types. Exits with 1 if a file is rejected."""
    report = _warehouse(spark, args).untyped_files.load(
        read_csv_lines(spark, args.files), enabled=args.enable
    )
    _write_or_show(report, args)
    return int(not report.filter("status = 'error'").isEmpty())


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the facts of the orders that late or corrected rows have left wrong."""
    warehouse = _warehouse(spark, args)
    run = Run(target_name=args.target)
    steps = [
        load.as_step() for load in repair_facts(warehouse, warehouse.staging(), run)
    ]
    warehouse.run_log.record(run, steps)
    _write_or_show(build_step_report(spark, steps), args)


def clean_build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine the raw rows that would fail a check, and rebuild the facts from the rest."""
    warehouse = _warehouse(spark, args)
    raw = (
        RawTables.in_folder(spark, args.source)
        if args.source
        else warehouse.staging().raw
    )
    _write_or_show(
        build_clean_facts(
            warehouse, raw, Run(full_refresh=True, target_name=args.target)
        ),
        args,
    )


def metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute metrics over the stored order facts."""
    orders = _warehouse(spark, args).order_facts.read_existing()
    _write_or_show(
        metric_query(orders, args.metrics, args.by, args.grain, args.where), args
    )


def log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report on the run log."""
    rows = _warehouse(spark, args).run_log.read_existing()
    _write_or_show(
        LOG_REPORTS[args.report](
            rows.filter(rows.job_name == args.job) if args.job else rows
        ),
        args,
    )


def log_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Log one run of a job outside the warehouse."""
    now = datetime.now(UTC).replace(tzinfo=None)
    report = (args.job, args.status, args.invocation, args.error, args.seconds, now)
    reports = create_local_dataframe(
        spark, [report], schemas.INPUT_SCHEMAS["external_job_reports"]
    )
    _write_or_show(
        _warehouse(spark, args).run_log.record_external(reports, args.target), args
    )


def prune_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete old runs from the run log."""
    _warehouse(spark, args).run_log.prune(args.keep_days)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the recommenders on the stored item facts and save them to a new folder."""
    warehouse = _warehouse(spark, args)
    item_facts = warehouse.item_facts.read_existing()
    Recommenders.fit(item_facts, warehouse.staging().products, args.without).save(
        args.models
    )


def recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a Parquet table of requests, or one request made of --viewed and --basket."""
    if args.requests:
        requests = spark.read.schema(schemas.REQUESTS).parquet(args.requests)
    else:
        requests = create_local_dataframe(
            spark, [(1, args.viewed, args.basket, datetime.now())], schemas.REQUESTS
        )
    weights = Weights(*args.weights) if args.weights else TUNED_WEIGHTS
    models = Recommenders.load(spark, args.models)
    if args.new_products:
        menu = spark.read.schema(schemas.RAW_SCHEMAS["raw_products"]).parquet(
            args.new_products
        )
        models = models.with_new_items(
            stage_products(menu, args.food_type, args.drink_type)
        )
    _write_or_show(models.recommend(requests, args.method, args.count, weights), args)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job on folders of arriving Parquet files."""
    warehouse = _warehouse(spark, args)
    job_class, feeds, static_inputs = STREAM_JOBS[args.job]
    static = [getattr(warehouse.staging(), name) for name in static_inputs]
    if job_class is Recommendations:
        if not args.models:
            raise SystemExit("the recommendations job needs --models")
        static.append(Recommenders.load(spark, args.models).hybrid)
    job = job_class(spark, f"{warehouse.root}/streams/{args.job}", *static)
    streams = [
        spark.readStream.schema(schemas.INPUT_SCHEMAS[name]).parquet(
            input_path(args.feeds, name)
        )
        for name in feeds
    ]
    job.start(*streams, every=args.every).awaitTermination()
    _write_or_show(job.result(), args)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions in `tillhouse.queries` that return a DataFrame."""
    found = pkgutil.iter_modules(queries.__path__, prefix=f"{queries.__name__}.")
    modules = [importlib.import_module(module.name) for module in found]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") is DataFrame
    }


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.food_type, args.drink_type)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="An order warehouse and its recommenders."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, on_warehouse: bool = True) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        sub.add_argument("--master", help="Spark master; leave out under spark-submit")
        sub.add_argument(
            "--output",
            help="write the whole result to this new Parquet folder instead of showing it",
        )
        if on_warehouse:
            sub.add_argument(
                "--warehouse", required=True, help="the warehouse's folder"
            )
            sub.add_argument(
                "--target",
                default=run_log.DEFAULT_TARGET,
                help="the environment's name in the log",
            )
        if on_warehouse or command is recommend:
            sub.add_argument(
                "--food-type",
                default=FOOD_TYPE,
                help="the product type that counts as food",
            )
            sub.add_argument(
                "--drink-type",
                default=DRINK_TYPE,
                help="the product type that counts as drink",
            )
        return sub

    source_help = (
        "folder of landed Parquet tables; by default the stored raw tables are used"
    )
    sub = add(refresh)
    sub.add_argument("--source", help=source_help)
    sub.add_argument(
        "--layers", nargs="+", choices=layers.LAYERS, default=layers.LAYERS
    )
    sub.add_argument(
        "--full-refresh", action="store_true", help="rebuild the facts from scratch"
    )
    sub.add_argument(
        "--warn-only", action="store_true", help="go on after failed checks"
    )

    add(repair)

    for sub in map(add, (load_csv, load_untyped)):
        sub.add_argument("--files", required=True, help="folder of CSV files")
        sub.add_argument(
            "--enable",
            action="store_true",
            help="really load; without it files are only judged",
        )

    add(clean_build).add_argument("--source", help=source_help)

    sub = add(metrics)
    sub.add_argument("--metrics", nargs="+", choices=METRICS, default=METRICS)
    sub.add_argument(
        "--by", nargs="+", choices=("order_id", "customer_id", "store_id"), default=()
    )
    sub.add_argument("--grain", choices=GRAINS)
    sub.add_argument("--where", help="a SQL condition on the order facts")

    sub = add(log)
    sub.add_argument("report", choices=LOG_REPORTS)
    sub.add_argument("--job", help="only this job's steps")

    sub = add(log_job)
    sub.add_argument("job")
    sub.add_argument("status", choices=("success", "failure", "running"))
    sub.add_argument("--invocation", help="the run's id; by default a new one")
    sub.add_argument("--error", help="what went wrong")
    sub.add_argument(
        "--seconds",
        type=lambda text: round(Decimal(text), 6),
        help="how long the job took",
    )

    add(prune_log).add_argument("--keep-days", type=int, default=RETENTION_DAYS)

    sub = add(train)
    sub.add_argument("--models", required=True, help="new folder for the models")
    sub.add_argument("--without", nargs="+", choices=OPTIONAL_MODELS, default=())

    sub = add(recommend, on_warehouse=False)
    sub.add_argument("--models", required=True, help="folder that train wrote")
    sub.add_argument(
        "--requests",
        help="Parquet table of request_id, viewed_item, basket and requested_at",
    )
    sub.add_argument("--viewed", help="the product being looked at")
    sub.add_argument(
        "--basket", nargs="+", default=[], help="the products in the basket"
    )
    sub.add_argument(
        "--new-products",
        help="Parquet product list whose never-sold items are offered too",
    )
    sub.add_argument("--method", choices=METHODS, default="hybrid")
    sub.add_argument("--count", type=int, default=TOP_N)
    sub.add_argument(
        "--weights",
        nargs=4,
        type=float,
        metavar=("CF", "CONTENT", "RULES", "POPULARITY"),
    )

    sub = add(stream)
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument(
        "--feeds",
        required=True,
        help="folder with a growing <table>.parquet folder for each feed",
    )
    sub.add_argument(
        "--every",
        help="an interval such as '1 minute'; by default the job stops once caught up",
    )
    sub.add_argument("--models", help="folder that train wrote")

    sub = add(query, on_warehouse=False)
    sub.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    sub.add_argument("--data", required=True, help="folder of input tables")
    return parser
