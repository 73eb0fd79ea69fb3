"""The command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

import starwright
from starwright.bank.raw.generation import generate_bank
from starwright.bank.raw.sample_data import SampleBank
from starwright.bank.star import (
    ACCOUNT_FROM_DICTIONARIES,
    BANK,
    CUSTOMER_WITH_DELETIONS,
)
from starwright.bank.streams import accounts, app, cash, ledger, monitor, transfers
from starwright.jobs import discover_jobs
from starwright.plans.audit import audit_star
from starwright.plans.config import read_star_config
from starwright.plans.warehouse import Warehouse
from starwright.session import build_session
from starwright.sources.feeds import Feeds, successive_loads
from starwright.sources.store import Store
from starwright.streaming.facts import build_fact_streams

STREAMS = {
    "account-balances": ledger.AccountBalances,
    "account-versions": accounts.AccountVersions,
    "app-sessions": app.AppSessions,
    "arrival-monitor": monitor.ArrivalMonitor,
    "balance-views": app.HourlyBalanceViews,
    "cash-matching": cash.CashMatching,
    "deposits": ledger.DepositFact,
    "raw-landing": app.RawLanding,
    "transfer-status": transfers.TransferStatusTotals,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    options.command(options)


def _generate(options: argparse.Namespace) -> None:
    """Land a sample bank's raw layer."""
    sample = SampleBank(seed=options.seed)
    generate_bank(build_session(), options.target, options.customers, sample).show(
        truncate=False
    )


def _refresh(options: argparse.Namespace) -> None:
    """Create or refresh a star from the rows that arrived before the load time."""
    warehouse = _warehouse(options)
    if options.no_facts:
        warehouse = Warehouse(warehouse.store, replace(warehouse.star, facts=()))
    feeds = Feeds(warehouse.spark, options.source, until=options.load_time)
    warehouse.refresh(feeds, options.load_time, options.rebuild_facts)


def _repair(options: argparse.Namespace) -> None:
    """Resolve the unknown keys of a stored star's facts again, now that more members are known."""
    _warehouse(options).repair_unknown_keys()


def _follow(options: argparse.Namespace) -> None:
    """Stream a star's facts from an inbox folder, while `refresh --no-facts` loads the rest."""
    warehouse = _warehouse(options)
    warehouse.initialize()
    running = [
        job.start(options.inbox, **_get_trigger_options(options))
        for job in build_fact_streams(warehouse)
    ]
    # Waiting in turns notices a failure in any of them.
    while running:
        running = [query for query in running if not query.awaitTermination(1)]


def _audit(options: argparse.Namespace) -> None:
    """Check a stored star's keys and versions, and fail if any rule is broken."""
    broken = audit_star(_warehouse(options)).where("violations > 0").collect()
    if broken:
        findings = (
            f"{table} has {count} violations of {rule}" for table, rule, count in broken
        )
        raise SystemExit("\n".join(findings))
    print("No rule is broken.")


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL over a stored star."""
    warehouse = _warehouse(options)
    warehouse.publish_views()
    warehouse.spark.sql(options.query).show(options.rows, truncate=False)


def _jobs(options: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a ready-made job, and show its result or write it as Parquet."""
    job = discover_jobs().get(options.job)
    if job is None:
        raise SystemExit(f"There is no job {options.job}; `starwright jobs` lists them")
    loads = successive_loads(*options.loads) if options.loads else None
    offered = {"target": options.target, "load_time": options.load_time, "loads": loads}
    given = {name: value for name, value in offered.items() if value is not None}
    unwanted = sorted(given.keys() - inspect.signature(job).parameters.keys())
    if unwanted:
        raise SystemExit(f"{options.job} takes no {', '.join(unwanted)}")
    result = job(build_session(), options.source, **given)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _stream(options: argparse.Namespace) -> None:
    """Run one of the bank's streams over an inbox folder."""
    spark = build_session()
    store = Store(spark, options.target)
    job_class = STREAMS[options.stream]
    if job_class is not ledger.DepositFact:
        job = job_class(store)
    elif options.dimensions:
        job = job_class(store, Feeds(spark, options.dimensions))
    else:
        raise SystemExit(f"{options.stream} needs --dimensions")
    job.start(options.inbox, **_get_trigger_options(options)).awaitTermination()


def _get_trigger_options(options: argparse.Namespace) -> dict[str, str]:
    return {"processingTime": options.every} if options.every else {}


def _warehouse(options: argparse.Namespace) -> Warehouse:
    star = read_star_config(options.model) if options.model else BANK
    if options.dictionary_tables:
        star = star.with_dimensions(ACCOUNT_FROM_DICTIONARIES)
    if options.customer_deletions:
        star = star.with_dimensions(CUSTOMER_WITH_DELETIONS)
    if options.infer_members:
        versioned = [dimension for dimension in star.dimensions if dimension.tracked]
        star = star.with_dimensions(
            *(replace(each, infers_members=True) for each in versioned)
        )
    return Warehouse(Store(build_session(), options.target), star)


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starwright", description=starwright.__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        subparser = commands.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        return subparser

    star = argparse.ArgumentParser(add_help=False)
    star.add_argument("--target", required=True, help="folder of the star")
    star.add_argument(
        "--model", help="TOML description of the star; default: the bank's"
    )
    variants = {
        "--dictionary-tables": "decode the bank's accounts from one table per dictionary",
        "--customer-deletions": "end the versions of the bank's deleted customers",
        "--infer-members": "add placeholders for members that events name first",
    }
    for flag, purpose in variants.items():
        star.add_argument(flag, action="store_true", help=purpose)

    inbox = argparse.ArgumentParser(add_help=False)
    inbox.add_argument(
        "--inbox", required=True, help="folder in which the feeds' files arrive"
    )
    inbox.add_argument(
        "--every", help="such as '5 minutes'; default: catch up once and end"
    )

    generate = add(_generate)
    generate.add_argument("--target", required=True, help="folder of the raw layer")
    generate.add_argument("--customers", type=int, default=500)
    generate.add_argument("--seed", type=int, default=SampleBank.seed)

    refresh = add(_refresh, star)
    refresh.add_argument(
        "--source", required=True, help="folder of the feeds or the raw layer"
    )
    refresh.add_argument("--load-time", type=_moment, default=datetime.now(UTC))
    refresh.add_argument(
        "--rebuild-facts", action="store_true", help="load all events again"
    )
    refresh.add_argument(
        "--no-facts", action="store_true", help="leave the facts to `follow`"
    )

    add(_repair, star)
    add(_follow, star, inbox)
    add(_audit, star)

    sql = add(_sql, star)
    sql.add_argument("query")
    sql.add_argument("--rows", type=int, default=20, help="how many rows to show")

    add(_jobs)

    run = add(_run)
    run.add_argument("job")
    run.add_argument(
        "--source", required=True, help="folder of the feeds or the raw layer"
    )
    run.add_argument("--target", help="folder for the tables that the job keeps")
    run.add_argument("--output", help="new folder for the result")
    run.add_argument("--rows", type=int, default=20, help="how many rows to show")
    run.add_argument("--load-time", type=_moment, help="for jobs that run one load")
    run.add_argument(
        "--loads", type=_moment, nargs="+", help="for jobs that run successive loads"
    )

    stream = add(_stream, inbox)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--target", required=True, help="folder for its tables and checkpoint"
    )
    stream.add_argument(
        "--dimensions", help="folder of the feeds that deposits are looked up in"
    )
    return parser
