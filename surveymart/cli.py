"""Command-line interface. Each job prints a one-line JSON status report and exits with code 1 on failure."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from surveymart.catalog import QUERIES
from surveymart.jobs import (
    catch_up,
    consolidation,
    erasure,
    load,
    maintenance,
    merge,
    publish,
    retract,
)
from surveymart.schemas import (
    ALL_TABLES,
    ERASURE_REQUESTS,
    FEED_PAGES,
    STAGING,
    SUBMISSIONS,
)
from surveymart.session import build_session
from surveymart.settings import LoadSettings
from surveymart.sources.fetch import fetch_pages, make_http_fetcher
from surveymart.sources.pages import FeedRequest, extract_pages, read_page_files
from surveymart.sources.sql_models import append_model, run_models
from surveymart.sources.tables import attach_tables, open_tables
from surveymart.storage.database import Database
from surveymart.storage.exports import export
from surveymart.storage.warehouse import Warehouse
from surveymart.streaming import alerts, ingest, live_figures
from surveymart.streaming.runner import read_parquet_stream

log = logging.getLogger(__name__)

# Secrets are read from the environment, which keeps them out of process listings and shell history.
TOKEN_ENV_VAR = "SURVEYMART_FEED_TOKEN"
DATABASE_ENV_VARS = {"user": "SURVEYMART_DB_USER", "password": "SURVEYMART_DB_PASSWORD"}

_TABLES = {table.name: table for table in ALL_TABLES}
_STREAMS = {
    "land-pages": (FEED_PAGES, ingest.land_pages),
    "assistance-alerts": (SUBMISSIONS, alerts.track_alerts),
    "question-favorability": (SUBMISSIONS, live_figures.track_question_favorability),
    "window-progress": (SUBMISSIONS, live_figures.track_window_progress),
}

Report = dict[str, Any] | None


@dataclass
class _Commands:
    """Subcommand handlers. Each method's docstring is used as the command's help text."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @cached_property
    def settings(self) -> LoadSettings:
        config = (
            json.loads(self.options.settings.read_text(encoding="utf-8"))
            if self.options.settings
            else {}
        )
        settings = LoadSettings.from_json(config)
        return replace(settings, as_of=self.options.as_of or settings.as_of)

    @cached_property
    def database(self) -> Database:
        credentials = {
            name: os.environ[var]
            for name, var in DATABASE_ENV_VARS.items()
            if var in os.environ
        }
        name_map = (
            json.loads(self.options.jdbc_names.read_text(encoding="utf-8"))
            if self.options.jdbc_names
            else {}
        )
        return Database(self.spark, self.options.jdbc_url, credentials, names=name_map)

    def attach(self) -> None:
        """Create or refresh tables from existing Parquet files, without copying them."""
        source = open_tables(self.spark, self.options.folder)
        tables = [_TABLES[name] for name in self.options.tables]
        for table in tables:
            for path in source.paths(table):
                if missing_columns := set(table.schema.names) - set(
                    self.spark.read.parquet(path).columns
                ):
                    raise ValueError(
                        f"{table.name} lacks the columns {sorted(missing_columns)}"
                    )
        attach_tables(self.warehouse, source, tables)

    def load(self) -> Report:
        """Extract from the feed, overwrite staging and append to the star schema."""
        args = self.warehouse, self._extract, self.settings
        if not self.options.jdbc_url:
            return _load_report(
                load.run_load(*args, full_reload=self.options.full_reload)
            )
        return _load_report(
            publish.run_database_load(
                self.database, *args, full_reload=self.options.full_reload
            )
        )

    def load_staging(self) -> Report:
        """Append the staged batch to the star schema, unless it has been loaded already."""
        return _load_report(load.load_staging(self.warehouse, self.settings))

    def load_arrivals(self) -> Report:
        """Load the archived submissions that have arrived since this command last ran."""
        loads = ingest.load_arrivals(
            self.warehouse, [self.options.archive], self.settings
        )
        return {"loads": list(map(_load_report, loads))}

    def resume(self) -> Report:
        """Resume an interrupted load."""
        resumed_load = load.resume_load(self.warehouse)
        return _load_report(resumed_load) if resumed_load else None

    def retract(self) -> Report:
        """Delete the surveys in the lookback window, along with their respondents, questions and facts."""
        if self.options.jdbc_url:
            return publish.retract_in_database(
                self.database, self.warehouse, self.settings
            )
        return {"rows_removed": retract.retract_recent(self.warehouse, self.settings)}

    def rerun(self) -> Report:
        """Retract the surveys in the lookback window and reload them from a full extract."""
        if self.options.jdbc_url:
            return _load_report(
                publish.rerun_in_database(
                    self.database, self.warehouse, self._extract, self.settings
                )
            )
        rows_removed, completed_load = retract.rerun(
            self.warehouse, self._extract, self.settings
        )
        return {"rows_removed": rows_removed, **_load_report(completed_load)}

    def backfill(self) -> Report:
        """Backfill a new warehouse with the full history from the submission archive."""
        return _load_report(
            load.backfill(self.warehouse, self._archive(), self.settings)
        )

    def merge_facts(self) -> None:
        """Upsert the staged answers into the fact table."""
        merge.merge_facts(self.warehouse, self.warehouse.read(STAGING), self.settings)

    def merge_arrivals(self) -> None:
        """Merge the archive's late-arriving and edited submissions, which the weekly load skips."""
        catch_up.merge_arrivals(
            self.warehouse, self._archive(), self.settings, self.options.since
        )

    def merge_submissions(self) -> None:
        """Upsert the feed's submissions into the current submissions table."""
        merge.merge_submissions(self.warehouse, self._pages(FeedRequest()))

    def archive_staging(self) -> Report:
        """Archive the staged batch to the staging history table."""
        return {
            "rows_written": maintenance.archive_staging(
                self.warehouse, self.settings
            ).rows
        }

    def dedupe_facts(self) -> None:
        """Deduplicate the facts loaded from the feed."""
        maintenance.dedupe_facts(self.warehouse, self.settings)

    def consolidate(self) -> None:
        """Merge duplicate rows in the survey, question and respondent dimensions."""
        consolidation.consolidate(self.warehouse, self.settings)

    def erase(self) -> Report:
        """Remove the participants named in erasure requests, and list the superseded folders to expire."""
        requests = self.spark.read.schema(ERASURE_REQUESTS.schema).parquet(
            self.options.requests
        )
        participants = erasure.get_participants_to_erase(requests, self.settings)
        return {
            "folders_to_expire": erasure.erase(
                self.warehouse, participants, self.settings
            )
        }

    def link_questions(self) -> None:
        """Assign a common key to questions with the same wording."""
        maintenance.link_common_questions(self.warehouse, self.settings)

    def type_options(self) -> None:
        """Fill in missing response types for answer options from a CSV file of response_orig and response_type."""
        maintenance.type_options(
            self.warehouse,
            self.spark.read.csv(self.options.file, header=True, escape='"'),
        )

    def stream(self) -> None:
        """Run a streaming query to update the page archive, the alerts or a live metric."""
        table, run_stream = _STREAMS[self.options.name]
        run_stream(
            self.warehouse,
            read_parquet_stream(self.spark, table, self.options.source),
            self.options.every,
        )

    def model(self) -> Report:
        """Append the result of a SQL file to a table."""
        appended_df = append_model(
            self.warehouse,
            self.options.file,
            self.options.table,
            self.options.parameters,
        )
        return {"rows_written": appended_df.count()}

    def models(self) -> Report:
        """Run SQL files in the given order, appending each result to the table of the same name."""
        row_counts = run_models(
            self.warehouse, self.options.files, self.options.parameters
        )
        return {
            "rows_written": {
                str(file): row_count
                for file, row_count in zip(self.options.files, row_counts)
            }
        }

    def query(self) -> None:
        """Run a named read-only query against a warehouse or a folder of Parquet tables."""
        query = QUERIES[self.options.name]
        output = self.options.output
        candidate_args = {"settings": self.settings, "output": output}
        kwargs = {
            name: value
            for name, value in candidate_args.items()
            if name in inspect.signature(query).parameters
        }
        result_df = query(self.spark, self.options.warehouse, **kwargs)
        if not output:
            result_df.show(truncate=False)
        elif "output" not in kwargs:
            export(result_df, output)

    def unused_folders(self) -> Report:
        """List the folders that are no longer referenced by any table."""
        return {"folders": self.warehouse.unused_folders()}

    def _archive(self) -> DataFrame:
        return self.spark.read.schema(SUBMISSIONS.schema).parquet(self.options.archive)

    def _pages(self, request: FeedRequest) -> DataFrame:
        if self.options.pages:
            return self.spark.read.schema(FEED_PAGES.schema).parquet(self.options.pages)
        if self.options.page_files:
            return read_page_files(self.spark, self.options.page_files)
        fetcher = make_http_fetcher(self.options.feed_url, os.environ[TOKEN_ENV_VAR])
        fetched_pages = fetch_pages(
            self.spark, fetcher, extract_id=time.time_ns(), request=request
        )
        return self.warehouse.read(
            FEED_PAGES, [self.warehouse.append(FEED_PAGES, fetched_pages)]
        )

    def _extract(self, request: FeedRequest) -> DataFrame:
        # The live feed filters server-side, so its response is loaded without further filtering.
        return extract_pages(
            self.warehouse,
            self._pages(request),
            FeedRequest() if self.options.feed_url else request,
        )


def _load_report(done: load.Load) -> dict[str, Any]:
    return {
        "query_date": done.query_date,
        "rows_written": done.rows_written,
        "rows_quarantined": done.quarantined_rows,
    }


def _build_parser() -> argparse.ArgumentParser:
    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument("warehouse", help="root folder of the warehouse")
    common_args.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="local time of the run (default: now)",
    )
    common_args.add_argument(
        "--settings", type=Path, help="JSON file with load settings"
    )
    common_args.add_argument("--debug", action="store_true", help="log in detail")

    feed_args = argparse.ArgumentParser(add_help=False)
    source_group = feed_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--pages", help="Parquet table of landed pages")
    source_group.add_argument(
        "--page-files", help="folder of <extract_id>/<page_number>.json files"
    )
    source_group.add_argument(
        "--feed-url", help=f"the live feed, with its token in ${TOKEN_ENV_VAR}"
    )

    jdbc_args = argparse.ArgumentParser(add_help=False)
    jdbc_args.add_argument(
        "--jdbc-url",
        help="change this database, using the warehouse folder as a new work area",
    )
    jdbc_args.add_argument(
        "--jdbc-names",
        type=Path,
        help="JSON file with the database's names for tables and columns",
    )

    model_args = argparse.ArgumentParser(add_help=False)
    model_args.add_argument(
        "--parameters", type=json.loads, help="JSON object with the named parameters"
    )

    archive_args = argparse.ArgumentParser(add_help=False)
    archive_args.add_argument("archive", help="Parquet folder of nested submissions")

    parser = argparse.ArgumentParser(prog="surveymart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        run: Callable[[_Commands], Report], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = subparsers.add_parser(
            name,
            help=run.__doc__,
            description=run.__doc__,
            parents=[common_args, *parents],
        )
        command.set_defaults(run=run)
        return command

    subparser = add_command(_Commands.attach)
    subparser.add_argument("folder", help="folder of <table>.parquet files")
    subparser.add_argument("tables", nargs="+", choices=_TABLES, metavar="table")

    subparser = add_command(_Commands.load, feed_args, jdbc_args)
    subparser.add_argument(
        "--full-reload",
        action="store_true",
        help="extract everything instead of from the cursor",
    )

    add_command(_Commands.load_staging)
    add_command(_Commands.load_arrivals, archive_args)
    add_command(_Commands.resume)
    add_command(_Commands.retract, jdbc_args)
    add_command(_Commands.rerun, feed_args, jdbc_args)
    add_command(_Commands.backfill, archive_args)
    add_command(_Commands.merge_facts)
    add_command(_Commands.merge_submissions, feed_args)
    add_command(_Commands.archive_staging)
    add_command(_Commands.dedupe_facts)
    add_command(_Commands.consolidate)
    add_command(_Commands.erase).add_argument(
        "requests", help="Parquet table of participant_id and requested_at"
    )
    add_command(_Commands.link_questions)
    add_command(_Commands.type_options).add_argument(
        "file", help="CSV file with a header line"
    )

    subparser = add_command(_Commands.merge_arrivals, archive_args)
    subparser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        required=True,
        help="earliest time of arrival",
    )

    subparser = add_command(_Commands.stream)
    subparser.add_argument("name", choices=_STREAMS)
    subparser.add_argument("source", help="Parquet folder in which the input arrives")
    subparser.add_argument(
        "--every", help="keep running at this interval, such as '30 seconds'"
    )

    subparser = add_command(_Commands.model, model_args)
    subparser.add_argument("file", type=Path, help="Spark SQL file with one query")
    subparser.add_argument("table", help="table to append to")
    add_command(_Commands.models, model_args).add_argument(
        "files", type=Path, nargs="+", help="Spark SQL files"
    )

    subparser = add_command(_Commands.query)
    subparser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'list'"
    )
    subparser.add_argument(
        "--output",
        help="new Parquet folder for the result (default: show its first rows)",
    )

    add_command(_Commands.unused_folders)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("surveymart").setLevel(
        logging.DEBUG if options.debug else logging.INFO
    )
    start_time = time.monotonic()
    try:
        report = {
            "status": "succeeded",
            **(options.run(_Commands(build_session(), options)) or {}),
        }
    except Exception as error:
        log.exception("%s failed", options.command)
        report = {"status": "failed", "error": f"{type(error).__name__}: {error}"}
    print(
        json.dumps(
            {
                "command": options.command,
                **report,
                "seconds": round(time.monotonic() - start_time, 1),
            }
        )
    )
    return int(report["status"] == "failed")
