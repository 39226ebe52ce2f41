"""Command-line interface to load and query a warehouse, or run a predefined job on a dataset."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fanfare.functions.phones import PhonePlans
from fanfare.functions.score import ScoreModel
from fanfare.jobs import customer_load, end_to_end, order_load
from fanfare.jobs.catalog import Catalog
from fanfare.jobs.warehouse import CUSTOMER_BUCKETS, Warehouse
from fanfare.plans import (
    customer_search,
    fanbase,
    integrity,
    lookups,
    order_search,
    rejects,
    scores,
)
from fanfare.plans.world_phones import WORLD_PLANS
from fanfare.queries import index
from fanfare.session import build_session
from fanfare.sources import schemas
from fanfare.sources.dataset import Dataset
from fanfare.sources.paged_service import PagedService, url_fetch
from fanfare.streaming.loads import OrderFolderStream

Command = Callable[[SparkSession, Namespace], DataFrame | None]

MAX_PRINTED_ROWS = 10_000


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    try:
        result = args.command(build_session(args.master), args)
    except customer_load.IncompleteFetchError as error:
        raise SystemExit(
            f"error: {error}; resume with --run-id {error.run_id}"
        ) from error
    except (AnalysisException, ValueError, lookups.NotFound) as error:
        raise SystemExit(f"error: {error}") from error
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        _print_result(result)


def set_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create a warehouse, import existing data and seed the exchange rates."""
    existing_tables = Dataset(spark, args.dataset).core[:2] if args.dataset else ()
    options = {"prefix": args.prefix, "customer_buckets": args.customer_buckets}
    return end_to_end.set_up_warehouse(
        spark, args.warehouse, *existing_tables, **options
    ).row_counts()


def load_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the paginated customer feed and show the status of each run."""
    warehouse = _open_warehouse(spark, args)
    pages = _get_page_source(spark, args)
    runs = customer_load.load_customers(
        warehouse, pages, _load_phone_plans(spark, args)
    )
    customer_load.require_complete(pages, runs)
    return runs


def load_orders(spark: SparkSession, args: Namespace) -> None:
    """Load XML activity files."""
    order_load.load_orders(_open_warehouse(spark, args), _get_file_source(spark, args))


def watch_orders(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new XML files as they arrive in a folder."""
    job = OrderFolderStream(_open_warehouse(spark, args), args.folder)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()


def replay_rejects(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retry XML orders that were rejected because the customer was unknown."""
    retried = order_load.replay_unknown_customers(
        _open_warehouse(spark, args), rejects.ORDER_FILES_SOURCE
    )
    return retried.groupBy("outcome").count()


def run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set up the warehouse, load both feeds and rank all countries."""
    feeds = (
        _get_page_source(spark, args),
        _get_file_source(spark, args),
        _load_phone_plans(spark, args),
    )
    options = {
        "as_of": args.as_of,
        "model": _build_score_model(args),
        "prefix": args.prefix,
    }
    return end_to_end.run_all(spark, args.warehouse, *feeds, **options).orderBy("rank")


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the core tables against their key constraints and the loaders' validation rules."""
    return integrity.audit_integrity(*_open_warehouse(spark, args).core)


def list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders of old table versions, which a cleanup job may delete."""
    warehouse = _open_warehouse(spark, args)
    for folder in (
        *warehouse.customer_table.superseded(),
        *warehouse.rate_table.superseded(),
    ):
        print(folder)


def list_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a page of customers."""
    customers = _open_warehouse(spark, args).customers
    return customer_search.find_customers(
        customers, args.page, args.page_size, args.country, args.q
    )


def show_profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a customer with their five most recent activities."""
    warehouse = _open_warehouse(spark, args)
    return lookups.find_profile(
        args.customer_id, warehouse.customers, warehouse.activity
    )


def show_score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a customer's score and its components."""
    core = _open_warehouse(spark, args).core
    return lookups.find_score(
        args.customer_id, *core, args.as_of or _now(), _build_score_model(args)
    )


def top_countries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the countries with the strongest fanbase."""
    model = _build_score_model(args)
    scored = scores.score_customers(
        *_open_warehouse(spark, args).core, args.as_of or _now(), model
    )
    return fanbase.top_countries(
        fanbase.fanbase_by_country(scored, model), args.top, args.skip_empty
    )


def list_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the 1,000 most recent matching activities."""
    period = args.from_ts, args.to_ts
    activity = _open_warehouse(spark, args).activity_in_months(*period)
    matches = order_search.filter_orders(
        activity, args.customer_id, *period, args.activity_type
    )
    return order_search.latest_orders(matches)


def run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL against the landing, core and mart schemas."""
    Catalog(_open_warehouse(spark, args), args.prefix).publish(
        args.as_of, _build_score_model(args)
    )
    return spark.sql(args.statement)


def run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined job on a dataset folder."""
    return index.get_queries()[args.name](spark, args.dataset)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fanfare", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *option_adders: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        sub.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        sub.add_argument("--output", help="write the result to this new Parquet folder")
        for add_options in option_adders:
            add_options(sub)
        return sub

    sub = add_command("setup", set_up, _add_warehouse_argument, _add_prefix_argument)
    sub.add_argument(
        "--dataset", help="a folder with the stored customers and activity"
    )
    sub.add_argument(
        "--customer-buckets",
        type=int,
        default=CUSTOMER_BUCKETS,
        help="about one per million customers expected; it cannot be changed later",
    )
    add_command(
        "load-customers", load_customers, _add_warehouse_argument, _add_page_arguments
    )
    add_command(
        "load-orders", load_orders, _add_warehouse_argument, _add_file_arguments
    )
    sub = add_command("watch-orders", watch_orders, _add_warehouse_argument)
    sub.add_argument("folder")
    sub.add_argument(
        "--every", help="keep running, such as every '5 minutes'; once by default"
    )
    add_command("replay-rejects", replay_rejects, _add_warehouse_argument)
    add_command(
        "run",
        run_all,
        _add_warehouse_argument,
        _add_page_arguments,
        _add_file_arguments,
        _add_score_arguments,
        _add_prefix_argument,
    )
    add_command("audit", audit, _add_warehouse_argument)
    add_command("superseded", list_superseded, _add_warehouse_argument)

    sub = add_command("customers", list_customers, _add_warehouse_argument)
    sub.add_argument("--page", type=int, default=1)
    sub.add_argument("--page-size", type=int, default=customer_search.PAGE_SIZE)
    sub.add_argument("--country", help="text to look for in the country")
    sub.add_argument("--q", help="text to look for in the names and the email")
    add_command("profile", show_profile, _add_warehouse_argument).add_argument(
        "customer_id"
    )
    add_command(
        "score", show_score, _add_warehouse_argument, _add_score_arguments
    ).add_argument("customer_id")
    sub = add_command(
        "countries", top_countries, _add_warehouse_argument, _add_score_arguments
    )
    sub.add_argument("--top", type=int, default=10)
    sub.add_argument(
        "--skip-empty", action="store_true", help="leave out countries without fans"
    )
    sub = add_command("orders", list_orders, _add_warehouse_argument)
    sub.add_argument("--customer-id")
    sub.add_argument("--from-ts", type=timestamp)
    sub.add_argument("--to-ts", type=timestamp)
    sub.add_argument("--activity-type")
    add_command(
        "sql",
        run_sql,
        _add_warehouse_argument,
        _add_score_arguments,
        _add_prefix_argument,
    ).add_argument("statement")

    sub = add_command("query", run_query)
    sub.add_argument(
        "name", choices=index.get_queries(), metavar="name", help="one of %(choices)s"
    )
    sub.add_argument("dataset")
    return parser


def timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp. The offset defaults to UTC and the time to midnight."""
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def _add_warehouse_argument(parser: ArgumentParser) -> None:
    parser.add_argument("warehouse", help="the warehouse's root folder")


def _add_prefix_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--prefix", default="", help="put before the names of the three schemas"
    )


def _add_score_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of", type=timestamp, help="the time to score at; now by default"
    )
    parser.add_argument(
        "--inactive-scores-zero",
        action="store_true",
        help="score no activity as 0, not as 85",
    )


def _add_page_arguments(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--url", help="the service's URL, with {offset} and {limit} in it"
    )
    source.add_argument("--pages", help="a Parquet table of recorded responses")
    parser.add_argument("--run-id", type=int, help="the pass over --url to resume")
    parser.add_argument(
        "--max-pages", type=int, help="fail if --url has more pages than this"
    )
    parser.add_argument(
        "--phone-plans", help="a Parquet table of plans; the world's by default"
    )


def _add_file_arguments(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--folder", help="a folder of XML files")
    source.add_argument("--files", help="a Parquet table of delivered files")


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if warehouse.rate_table.location is None:
        raise ValueError(f"there is no warehouse at {args.warehouse}; run setup first")
    return warehouse


def _get_page_source(spark: SparkSession, args: Namespace) -> PagedService | DataFrame:
    if args.pages:
        return spark.read.schema(schemas.CUSTOMER_PAGES).parquet(args.pages)
    now = _now()
    run_id = int(now.timestamp()) if args.run_id is None else args.run_id
    return PagedService(url_fetch(args.url), run_id, now, max_pages=args.max_pages)


def _get_file_source(spark: SparkSession, args: Namespace) -> str | DataFrame:
    return args.folder or spark.read.schema(schemas.ORDER_FILES).parquet(args.files)


def _load_phone_plans(spark: SparkSession, args: Namespace) -> PhonePlans:
    if args.phone_plans:
        return PhonePlans.from_table(
            spark.read.schema(schemas.PHONE_PLANS).parquet(args.phone_plans)
        )
    return WORLD_PLANS


def _build_score_model(args: Namespace) -> ScoreModel:
    return ScoreModel(inactive_scores_zero=args.inactive_scores_zero)


def _now() -> datetime:
    return datetime.now(UTC)


def _print_result(result: DataFrame) -> None:
    lines = result.select(rejects.raw_json(["*"])).head(MAX_PRINTED_ROWS + 1)
    if len(lines) > MAX_PRINTED_ROWS:
        raise SystemExit(
            f"error: the result has over {MAX_PRINTED_ROWS} rows; use --output"
        )
    for (line,) in lines:
        print(line)
