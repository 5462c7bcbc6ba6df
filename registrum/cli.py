"""The command line: load a delivery, validate a data set, run a job or query the tables."""

import argparse
import ast
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from registrum import jobs
from registrum.model.calendar import AS_OF, TERM, Term
from registrum.plans.accounting import LINE_COUNT_COLUMNS
from registrum.plans.delivery import LINE_ACCOUNT, load_delivery, summarize_load
from registrum.plans.progress import LoadSettings
from registrum.plans.term import PLACEHOLDER_SCORES, TermSettings, load_term
from registrum.quality.validation import validate
from registrum.session import build_session
from registrum.sources.dataset import open_tables, register_views

_SCORES = "student_user_id bigint, course_id bigint, grade_value smallint"
# Schemas of the optional input files that a load accepts in addition to the delivery.
TERM_INPUTS = {
    "rooms": "classroom_id bigint, room_number string, capacity smallint",
    "availability": (
        "teacher_id bigint, academic_year smallint, semester smallint, day_of_week smallint,"
        " pair_no smallint"
    ),
    "entrance_scores": _SCORES,
    "exam_scores": _SCORES,
    "retake_scores": _SCORES,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        return _list()
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("registrum").setLevel(logging.INFO)
    return options.action(build_session(options.master), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="registrum", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    load_parser = subparsers.add_parser(
        "load", help="load a CSV folder, or continue a stopped load of it"
    )
    load_parser.add_argument("csv_dir")
    load_parser.add_argument("out_dir")
    load_parser.add_argument(
        "--reset", action="store_true", help="replace all earlier contents"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="fail a stage on any rejected record"
    )
    load_parser.add_argument(
        "--strict-quotes", action="store_true", help="fail only on broken quoting"
    )
    load_parser.add_argument(
        "--trace-lines", action="store_true", help="record the outcome of every line"
    )
    load_parser.add_argument(
        "--tables-only", action="store_true", help="derive nothing for the term"
    )
    load_parser.add_argument("--year", type=int, default=TERM.academic_year)
    load_parser.add_argument(
        "--semester", type=int, default=TERM.semester, choices=(1, 2)
    )
    load_parser.add_argument("--as-of", type=datetime.fromisoformat, default=AS_OF)
    for name, schema in TERM_INPUTS.items():
        columns = ", ".join(column.split()[0] for column in schema.split(", "))
        load_parser.add_argument(
            f"--{name.replace('_', '-')}", help=f"a .csv or Parquet file: {columns}"
        )
    load_parser.add_argument(
        "--stand-in-scores",
        action="store_true",
        help="rehearse: make up the scores not given",
    )
    load_parser.set_defaults(action=_load)

    validate_parser = subparsers.add_parser(
        "validate", help="check every rule; the status is 1 if any fails"
    )
    validate_parser.add_argument("data_dir")
    validate_parser.add_argument("--out-dir", help="where to publish the report")
    validate_parser.add_argument(
        "--layout", choices=("nested", "relational"), default="nested"
    )
    validate_parser.add_argument("--as-of", type=datetime.fromisoformat, default=AS_OF)
    validate_parser.set_defaults(action=_validate)

    run_parser = subparsers.add_parser(
        "run", help="run a job, and show or save its result"
    )
    run_parser.add_argument("job", choices=sorted(jobs.get_all_jobs()), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "settings", nargs="*", metavar="name=value", help="the job's own arguments"
    )
    run_parser.set_defaults(action=_run)

    sql_parser = subparsers.add_parser(
        "sql", help="run a Spark SQL query over the relational tables"
    )
    sql_parser.add_argument("data_dir")
    sql_parser.add_argument("query")
    sql_parser.set_defaults(action=_sql)

    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--save", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show otherwise"
        )
    return parser


def _list() -> int:
    for package in jobs.PACKAGES:
        print(package)
        for name, job in jobs.get_package_jobs(package).items():
            print(f"  {name:<28}{jobs.summary(job)}")
    return 0


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    load_settings = LoadSettings(
        options.csv_dir,
        options.strict,
        options.as_of,
        strict_quotes=options.strict_quotes,
        trace_lines=options.trace_lines,
    )
    if options.tables_only:
        store = load_delivery(
            spark, load_settings, options.out_dir, reset=options.reset
        ).store
    else:
        inputs = dict(PLACEHOLDER_SCORES) if options.stand_in_scores else {}
        for name, schema in TERM_INPUTS.items():
            if path := getattr(options, name):
                inputs[name] = _read_input(spark, path, schema)
        settings = TermSettings(Term(options.year, options.semester), **inputs)
        store = load_term(
            spark, load_settings, options.out_dir, settings, reset=options.reset
        ).store
    summarize_load(store).orderBy("table_name").show()
    total_exprs = (
        f"sum({column}) AS {column}"
        for column in ("physical_lines", *LINE_COUNT_COLUMNS)
    )
    store.read(LINE_ACCOUNT).selectExpr("count(*) AS files", *total_exprs).show()
    return 0


def _read_input(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read columns by name and cast them to `schema`. An invalid cast fails the stage."""
    file_format = "csv" if path.endswith(".csv") else "parquet"
    df = spark.read.load(path, file_format, header=True, escape='"')
    columns = (column.split() for column in schema.split(", "))
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns)
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> int:
    report, passed = validate(
        spark,
        options.data_dir,
        options.out_dir,
        as_of=options.as_of,
        layout=options.layout,
    )
    for rule in report.filter("violations > 0").orderBy(*report.columns).collect():
        print(*rule, sep="\t")
    print("passed" if passed else "failed")
    return 0 if passed else 1


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    job = jobs.get_all_jobs()[options.job]
    return _output_result(
        job(spark, options.data_dir, **parse_job_arguments(job, options.settings)),
        options,
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> int:
    register_views(open_tables(spark, options.data_dir))
    return _output_result(spark.sql(options.query), options)


def _output_result(result: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        result.write.save(options.save, format=options.format, header=True, escape='"')
    else:
        result.show(options.rows, truncate=60)
    return 0


def parse_job_arguments(job: jobs.Job, settings: Sequence[str]) -> dict[str, object]:
    """Parse `name=value` pairs, inferring each value's type from the parameter's default."""
    _, _, *parameters = inspect.signature(job).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    arguments = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in defaults:
            raise SystemExit(
                f"{job.__name__} takes {', '.join(defaults) or 'nothing'}, not {name}"
            )
        default = defaults[name]
        if name.endswith("_dir") or isinstance(default, str):
            arguments[name] = raw_value
        elif isinstance(default, date):
            arguments[name] = type(default).fromisoformat(raw_value)
        elif isinstance(default, Decimal):
            arguments[name] = Decimal(raw_value)
        else:
            arguments[name] = ast.literal_eval(raw_value)
    return arguments
