"""Find the recurring phrases in a log stream, match lines against them and chart the counts."""

from __future__ import annotations

import argparse
import itertools
import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from phrasewatch.deployment import Deployment
from phrasewatch.jobs import backfill, chain, ingest, maintenance, viewer
from phrasewatch.operators.pattern_lists import parse_pattern_list
from phrasewatch.plans.catalog import PLANS
from phrasewatch.session import build_session
from phrasewatch.settings import (
    MATCHER_SETTINGS,
    RECOGNIZER_SETTINGS,
    VIEWER_HORIZON_SECONDS,
    Settings,
    SettingsError,
)
from phrasewatch.sources.files import read_csv_rows
from phrasewatch.sources.store import DAILY_TABLES, SNAPSHOT_TABLES, Store
from phrasewatch.sources.topics import Reading
from phrasewatch.streaming import (
    closings,
    consumers,
    coupled,
    intake,
    matcher,
    recognizer,
)
from phrasewatch.streaming.archive import LineArchive
from phrasewatch.streaming.run import StreamRun
from phrasewatch.streaming.takeover import ConsumerGroup
from phrasewatch.streaming.windows import count_late_rows

Arguments = argparse.Namespace
Job = Callable[[Deployment, Arguments], None]

_JOBS_WITH_WATERMARK = (
    "recognizer",
    "sliding_recognizer",
    "announcer",
    "matcher",
    "watch_list",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Faulty settings end it, with all their faults named, before Spark starts."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("phrasewatch").setLevel(logging.INFO)
    if arguments.command == "report":
        _run_report(arguments)
        return 0
    try:
        settings = (
            Settings.from_file(arguments.settings, arguments.required)
            if arguments.settings
            else Settings()
        )
    except (OSError, SettingsError) as fault:
        parser.error(f"{arguments.settings}: {fault}")
    store = Store(build_session(f"phrasewatch {arguments.command}"), arguments.store)
    arguments.job(Deployment(settings, store), arguments)
    return 0


def ship(site: Deployment, arguments: Arguments) -> None:
    """Send every line of some log files to the log topic."""
    print(
        f"sent {ingest.publish_files(site.log_files(arguments.files), site.topic())} messages"
    )


def ship_folder(site: Deployment, arguments: Arguments) -> None:
    """Watch a folder, and send each file that lands in it once."""
    with _run_streams(site, arguments) as run:
        intake.start_folder_shipper(run, arguments.folder, site.topic())


def recognize(site: Deployment, arguments: Arguments) -> None:
    """Store each minute's best frequent patterns."""
    with _run_streams(site, arguments, export=["ranked"]) as run:
        messages = site.messages(site.settings.recognizer_group, backlog=run.backlog)
        recognizer.start_recognizer(run, messages, site.settings)
        if arguments.sliding:
            recognizer.start_sliding_recognizer(run, messages, site.settings)
        if arguments.announce:
            recognizer.start_announcer(
                run, messages, site.settings, site.store.table("ranked").read
            )


def match(site: Deployment, arguments: Arguments) -> None:
    """Store every match of a recently ranked pattern, and the sums per second."""
    with _run_streams(site, arguments, export=["matches", "rollups"]) as run:
        latest = matcher.LatestPatternsMatcher(site.newest_ranked, site.settings.top_k)
        matcher.start_matcher(
            run, site.messages(site.settings.matcher_group, backlog=run.backlog), latest
        )


def recognize_and_match(site: Deployment, arguments: Arguments) -> None:
    """Run the recognizer and the matcher together."""
    with _run_streams(site, arguments, export=["ranked", "matches", "rollups"]) as run:
        to_mine = site.messages(site.settings.recognizer_group, backlog=run.backlog)
        to_match = site.messages(site.settings.matcher_group, backlog=run.backlog)
        coupled.start_recognizer_and_matcher(run, to_mine, to_match, site.settings)


def match_list(site: Deployment, arguments: Arguments) -> None:
    """Count each minute's lines that hold a pattern of a CSV list."""
    with _run_streams(site, arguments) as run:
        patterns = parse_pattern_list(read_csv_rows(site.store.spark, arguments.csv))
        matcher.start_watch_list(run, site.messages(backlog=run.backlog), patterns)


def archive(site: Deployment, arguments: Arguments) -> None:
    """Land the topic in hourly folders."""
    with _run_streams(site, arguments) as run:
        LineArchive(site.store).start(run, site.messages(backlog=run.backlog))


def drop_resends(site: Deployment, arguments: Arguments) -> None:
    """Store the topic without the messages that producers sent again."""
    with _run_streams(site, arguments) as run:
        intake.start_deduplication(run, site.messages(backlog=run.backlog))


def take_over(site: Deployment, arguments: Arguments) -> None:
    """Store the messages that the settings' consumer group has not read, and save its new offsets."""
    group = ConsumerGroup(site.store, site.settings.consumer_group or "")
    topic = site.topic()
    if arguments.offsets:
        group.advance(
            site.store.spark.read.csv(
                arguments.offsets, group.offsets.schema, mode="FAILFAST"
            )
        )
    group.take_over(topic.read())
    with _run_streams(site, arguments) as run:
        group.start(
            run, topic.read_stream(Reading(group.name, "earliest", run.backlog))
        )


def record_closings(site: Deployment, arguments: Arguments) -> None:
    """Record which partition held up each minute. A backlog run then prints how many messages came too late."""
    with _run_streams(site, arguments) as run:
        closings.start_minute_closings(run, site.messages(backlog=run.backlog))
    _write_or_show(
        closings.build_closing_report(site.store).orderBy("window_end"), arguments
    )


def follow_matches(site: Deployment, arguments: Arguments) -> None:
    """Keep running totals and bursts of the stored matches, and publish their counts per 100 ms."""
    with _run_streams(site, arguments) as run:
        matches = site.store.table("matches").read_stream(bounded=run.backlog)
        consumers.start_pattern_totals(run, matches)
        consumers.start_pattern_bursts(
            run, matches, wait_seconds=arguments.wait_seconds
        )
        consumers.start_match_feed(
            run, matches, site.topic(arguments.feed_topic), arguments.wait_seconds
        )


def view(site: Deployment, arguments: Arguments) -> None:
    """Print the totals of the recent matches that this viewer has not seen yet."""
    for poll_no in range(arguments.polls) if arguments.polls else itertools.count():
        time.sleep(arguments.pause_seconds if poll_no else 0)
        totals = viewer.poll_viewer(site.store, arguments.viewer_id, site.database())
        for row in totals.orderBy("pattern").toLocalIterator():
            print(f"{row.occurrence:>12}  {row.pattern}", flush=True)


def files_to_totals(site: Deployment, arguments: Arguments) -> None:
    """Ship log files, rank their patterns, match their lines and print the totals, in one batch run."""
    totals = chain.run_files_to_totals(
        site.log_files(arguments.files), site.store, site.settings
    )
    totals.orderBy("matched_lines", ascending=False).show(
        2 * site.settings.top_k, truncate=False
    )


def parse(site: Deployment, arguments: Arguments) -> None:
    """Sort the retained messages into usable entries and rejects."""
    ingest.validate_and_store_messages(
        site.topic().read(), site.store, strict=arguments.strict
    )


def backfill_ranked(site: Deployment, _: Arguments) -> None:
    """Recompute the minutes of the retained messages in the ranked table."""
    backfill.backfill_rankings(site.topic().read(), site.store, site.settings)


def backfill_matches(site: Deployment, _: Arguments) -> None:
    """Match the retained messages against the patterns that were ranked at their time."""
    backfill.backfill_matches(
        site.topic().read(),
        site.store.table("ranked").read(),
        site.store,
        site.settings,
    )


def rebuild_rollups(site: Deployment, _: Arguments) -> None:
    """Recompute the per-second sums from the stored raw matches."""
    maintenance.rebuild_rollups(site.store.table("matches").read(), site.store)


def compact(site: Deployment, _: Arguments) -> None:
    """Pack the small batches of all tables into large files. Live jobs may go on meanwhile."""
    maintenance.compact_tables(site.store)


def compact_ranked(site: Deployment, _: Arguments) -> None:
    """Remove repeated and unusable rows from the ranked table."""
    maintenance.compact_ranked(site.store, site.settings)


def build_tiers(site: Deployment, _: Arguments) -> None:
    """Sum the rollups into minute, hour and day tables."""
    maintenance.build_tiers(site.store.table("rollups").read(), site.store)


def purge_matches(site: Deployment, arguments: Arguments) -> None:
    """Move the raw matches that viewers no longer see to the archive."""
    # Whole seconds go or stay together, so that rebuilding the rollups never sums a part of one.
    first_kept = datetime.now(UTC).replace(microsecond=0) - timedelta(
        seconds=arguments.keep_seconds
    )
    maintenance.archive_matches(site.store, first_kept - timedelta.resolution)


def show(site: Deployment, arguments: Arguments) -> None:
    """Print or save one of the store's tables."""
    store = site.store.of_job(arguments.of_job) if arguments.of_job else site.store
    store = site.store.of_group(arguments.of_group) if arguments.of_group else store
    _write_or_show(store.any_table(arguments.table).read(), arguments)


def show_late(site: Deployment, arguments: Arguments) -> None:
    """Print or save how many rows came too late for each window that a job had closed."""
    _write_or_show(count_late_rows(site.store, arguments.of), arguments)


def list_superseded(site: Deployment, _: Arguments) -> None:
    """Print the folders that rewrites have replaced, for a retention policy to expire."""
    for folder in site.store.superseded_folders():
        print(folder)


def _run_report(arguments: Arguments) -> None:
    _write_or_show(
        PLANS[arguments.name](
            build_session(f"phrasewatch {arguments.name}"), arguments.data
        ),
        arguments,
    )


def _write_or_show(rows: DataFrame, arguments: Arguments) -> None:
    if arguments.out:
        rows.write.parquet(arguments.out)
    else:
        rows.show(arguments.rows, truncate=False)


@contextmanager
def _run_streams(
    site: Deployment, arguments: Arguments, export: Sequence[str] = ()
) -> Iterator[StreamRun]:
    """Run the queries started in the block to their end, copying the tables in `export` to the database, if any."""
    with StreamRun(
        site.store,
        backlog=arguments.backlog or arguments.close_windows,
        leave_open=not arguments.close_windows,
        partitions=range(arguments.partitions),
        trigger_seconds=arguments.trigger_seconds,
    ) as run:
        yield run
        if database := site.database():
            consumers.start_database_export(run, database, export)
        run.wait()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="phrasewatch", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    streaming = argparse.ArgumentParser(add_help=False)
    streaming.add_argument(
        "--backlog", action="store_true", help="work through what is there, then end"
    )
    streaming.add_argument(
        "--close-windows",
        action="store_true",
        help="like --backlog, but close all windows; their later rows are late",
    )
    streaming.add_argument(
        "--partitions",
        type=int,
        default=1,
        help="how many to wait for before their first message",
    )
    streaming.add_argument(
        "--trigger-seconds",
        type=float,
        default=1.0,
        help="the least time between live batches",
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--out", help="a new folder to save all rows in, as Parquet")
    output.add_argument(
        "--rows", type=int, default=20, help="how many rows to print without --out"
    )

    def add(
        job: Job, *options: argparse.ArgumentParser, required: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(
            name, parents=options, help=job.__doc__, description=job.__doc__
        )
        command.add_argument(
            "--store",
            required=True,
            help="the folder of this deployment's tables and checkpoints",
        )
        command.add_argument(
            "--settings", required=bool(required), help="a file of `name = value` lines"
        )
        command.set_defaults(job=job, required=required)
        return command

    add(ship).add_argument("files", nargs="+")
    add(ship_folder, streaming).add_argument("folder")
    command = add(recognize, streaming, required=RECOGNIZER_SETTINGS)
    command.add_argument(
        "--sliding",
        action="store_true",
        help="also rank the last five minutes, every minute",
    )
    command.add_argument(
        "--announce",
        action="store_true",
        help="also announce patterns that were never ranked",
    )
    add(match, streaming, required=MATCHER_SETTINGS)
    add(
        recognize_and_match,
        streaming,
        required=sorted({*RECOGNIZER_SETTINGS, *MATCHER_SETTINGS}),
    )
    add(match_list, streaming).add_argument("csv")
    add(archive, streaming)
    add(drop_resends, streaming)
    command = add(take_over, streaming, required=["consumerGroup"])
    command.add_argument(
        "--offsets",
        help="a CSV file of `partition,next offset` that the group has reached elsewhere",
    )
    add(record_closings, streaming, output)
    command = add(follow_matches, streaming)
    command.add_argument("--feed-topic", default="match-feed")
    command.add_argument(
        "--wait-seconds",
        type=float,
        default=1.0,
        help="event time to wait for late matches",
    )
    command = add(view)
    command.add_argument(
        "--viewer-id", type=int, default=0, help="whose cursor to go on from"
    )
    command.add_argument("--polls", type=int, help="stop after this many")
    command.add_argument("--pause-seconds", type=float, default=1.0)
    add(files_to_totals, required=RECOGNIZER_SETTINGS).add_argument("files", nargs="+")
    add(parse).add_argument(
        "--strict", action="store_true", help="fail at the first reject"
    )
    for job in (
        backfill_ranked,
        backfill_matches,
        rebuild_rollups,
        compact,
        compact_ranked,
        build_tiers,
    ):
        add(job)
    add(list_superseded)
    add(purge_matches).add_argument(
        "--keep-seconds", type=int, default=VIEWER_HORIZON_SECONDS
    )
    command = add(show, output)
    command.add_argument("table", choices=[*DAILY_TABLES, *SNAPSHOT_TABLES])
    owner = command.add_mutually_exclusive_group()
    owner.add_argument(
        "--of-job",
        help="a table that this job keeps for itself, such as `lines` of `recognizer`",
    )
    owner.add_argument("--of-group", help="a table of this consumer group")
    add(show_late, output).add_argument("of", choices=_JOBS_WITH_WATERMARK)

    command = commands.add_parser(
        "report",
        parents=[output],
        help="Run a ready-made plan over a folder of tables.",
    )
    command.add_argument(
        "name", choices=PLANS, metavar="NAME", help=f"one of: {', '.join(PLANS)}"
    )
    command.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    return parser
