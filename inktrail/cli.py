"""Command-line interface: load and maintain a data lake, rank contributors, or run a query."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from inktrail.lake import loads
from inktrail.lake.layout import Lake
from inktrail.lake.master import Master, SnapshotDamaged
from inktrail.queries.catalog import discover_queries
from inktrail.session import build_session
from inktrail.sources.data_folder import DataFolder
from inktrail.sources.raw import RawFolder
from inktrail.sources.table import ConcurrentWrite

_QUERY_OPTIONS = {
    "topic": {"help": "the topic, for queries about one"},
    "wildcards": {
        "action": "store_const",
        "const": True,
        "help": "read %% and _ as in SQL's LIKE",
    },
    "rows": {"type": int, "help": "the length of each top list"},
    "out": {"help": "the folder in which the query keeps its tables"},
    "edges": {
        "help": "the --out of resolve_links, whose edges a graph query then reads"
    },
}
_FORMAT = {"choices": ["parquet", "avro"], "help": "the master's file format"}
_STRICT = {"action": "store_true", "help": "fail instead of quarantining"}
_USER_FACING_ERRORS = (
    OSError,
    ValueError,
    AnalysisException,
    ConcurrentWrite,
    SnapshotDamaged,
)

# Registers a subcommand from its name, handler and description.
_AddCommand = Callable[[str, Callable[..., None] | None, str], ArgumentParser]

_log = logging.getLogger("inktrail")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    argv = sys.argv[1:] if argv is None else argv
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:33}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    if garbled_args := [arg for arg in argv if "??" in arg]:
        _log.warning(
            "%s may have lost accents: spark-submit needs a UTF-8 locale", garbled_args
        )
    try:
        options.run(spark or build_session(), options)
    except _USER_FACING_ERRORS as error:
        print(f"inktrail: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="inktrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., None] | None, description: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler, format=None)
        return subparser

    def add_lake_command(
        name: str, handler: Callable[..., None], description: str
    ) -> ArgumentParser:
        def run(spark: SparkSession, options: Namespace) -> None:
            handler(
                Lake(spark, options.root, options.wiki, options.date, options.format),
                options,
            )

        subparser = add_command(name, run, description)
        subparser.add_argument("root", help="the lake's root folder")
        subparser.add_argument(
            "wiki", help="the wiki's name; its dumps lie in <root>/<wiki>/raw"
        )
        subparser.add_argument("date", help="the dump date, such as 20200201")
        return subparser

    _add_lake_commands(add_lake_command)
    _add_maintenance_commands(add_lake_command)
    _add_folder_commands(add_command)
    return parser


def _add_lake_commands(add_command: _AddCommand) -> None:
    load_parser = add_command(
        "load", _load, "load raw dumps into the master, resuming a stopped load"
    )
    load_parser.add_argument("--format", **_FORMAT)
    load_parser.add_argument("--strict", **_STRICT)
    load_parser.add_argument(
        "--reload", action="store_true", help="replace what is already loaded"
    )

    import_parser = add_command(
        "import", _import, "make existing Avro files the master"
    )
    import_parser.add_argument(
        "pages", help="a path pattern for the page history files"
    )
    import_parser.add_argument("links", help="a path pattern for the link files")
    import_parser.add_argument("--format", **_FORMAT)

    rank_parser = add_command(
        "rank", _rank, "rank a topic's contributors, loading the dumps if needed"
    )
    rank_parser.add_argument("topic", nargs="+", help="the words to look for in titles")
    rank_parser.add_argument(
        "--rows", type=int, default=20, help="how many contributors to show"
    )
    rank_parser.add_argument(
        "--stages", action="store_true", help="preview the weighted ranking's stages"
    )
    mode_group = rank_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--clean", action="store_true", help="resolve links, count each page once"
    )
    mode_group.add_argument(
        "--wildcards", action="store_true", help="read %% and _ as in SQL's LIKE"
    )


def _add_maintenance_commands(add_command: _AddCommand) -> None:
    merge_parser = add_command(
        "merge", _merge, "apply a revision feed and a link feed to the master"
    )
    merge_parser.add_argument(
        "feeds", help="a folder with revision_feed.parquet and link_feed.parquet"
    )
    add_command(
        "check",
        lambda lake, _: _show_result(lake.full.check()),
        "write and show the integrity report",
    )
    add_command(
        "sample", lambda lake, _: lake.extract_test(), "fill master/test with a sample"
    )
    add_command("lock", lambda lake, _: lake.full.lock(), "refuse writes to the master")
    add_command(
        "unlock", lambda lake, _: lake.full.unlock(), "allow writes to the master again"
    )
    for subparser in (
        add_command(
            "snapshot",
            lambda lake, options: lake.full.snapshot(options.name),
            "take a snapshot",
        ),
        add_command(
            "restore",
            lambda lake, options: lake.full.restore(options.name),
            "restore a snapshot",
        ),
    ):
        subparser.add_argument("name", help="the snapshot's name")
    add_command(
        "unused",
        _unused,
        "list the master's folders that no table or snapshot needs any more",
    )


def _add_folder_commands(add_command: _AddCommand) -> None:
    for name, loader, description in (
        (
            "load-history",
            loads.load_history,
            "replace any master's pages from a folder of dumps",
        ),
        (
            "load-links",
            loads.load_links,
            "replace any master's links from a folder of dumps",
        ),
    ):
        subparser = add_command(name, _load_folder, description)
        subparser.add_argument("raw", help="the folder of dump files")
        subparser.add_argument("master", help="the folder of master tables")
        subparser.add_argument("--format", **_FORMAT)
        subparser.add_argument("--strict", **_STRICT)
        subparser.set_defaults(load=loader)

    add_command("list", None, "list the ready-made queries")
    query_parser = add_command("query", _query, "run a ready-made query")
    query_parser.add_argument("name", help="a name that the list command shows")
    query_parser.add_argument(
        "folder", help="a folder of input tables, or of master tables"
    )
    for name, settings in _QUERY_OPTIONS.items():
        query_parser.add_argument(f"--{name}", **settings)
    query_parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )


def _load(lake: Lake, options: Namespace) -> None:
    if options.reload:
        loads.load_history(lake.raw, lake.full, options.strict)
        loads.load_links(lake.raw, lake.full, options.strict)
    lake.load_master(options.strict)


def _load_folder(spark: SparkSession, options: Namespace) -> None:
    master = Master(spark, options.master, options.format)
    options.load(RawFolder(spark, options.raw), master, options.strict)
    master.store_schemas()


def _import(lake: Lake, options: Namespace) -> None:
    lake.import_master(options.pages, options.links)


def _rank(lake: Lake, options: Namespace) -> None:
    topic = " ".join(options.topic)
    if options.clean:
        _show_result(lake.experts(topic).orderBy("rank"), options.rows)
        return
    stages = lake.weighted_topic(topic, options.wildcards)
    if options.stages:
        for stage in (stages.seeds, stages.outbound, stages.inbound, stages.combined):
            print(stage.__name__)
            _show_result(stage().select("p_id", "p_title"))
    _show_result(stages.top_contributors(options.rows), options.rows)


def _merge(lake: Lake, options: Namespace) -> None:
    feeds = DataFolder(lake.full.spark, options.feeds)
    revisions = feeds.table("revision_feed", True)
    link_changes = feeds.table("link_feed", True)
    lake.full.merge_revisions(revisions)
    lake.full.merge_links(link_changes)


def _unused(lake: Lake, _options: Namespace) -> None:
    for folder in lake.full.unused_folders():
        print(folder)


def _query(spark: SparkSession, options: Namespace) -> None:
    query = discover_queries().get(options.name)
    if query is None:
        raise ValueError(f"no query is called {options.name}")
    query_kwargs = {
        name: value
        for name in _QUERY_OPTIONS
        if (value := vars(options)[name]) is not None
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(f"{options.name} takes no --{min(unsupported)}")
    result = query(spark, options.folder, **query_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        _show_result(result, max(options.rows or 0, 20))


def _show_result(df: DataFrame, num_rows: int = 20) -> None:
    df.show(num_rows, truncate=80)
