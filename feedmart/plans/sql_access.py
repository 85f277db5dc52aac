"""SQL interface to the mart for analysts, reporting tools and existing warehouse load scripts.

Statements are passed to Spark SQL unchanged, except for these warehouse dialect features:

* ``public.`` resolves to the mart's database;
* ``TO_DATE`` and ``TRY_TO_DATE`` accept case-insensitive literal patterns such as ``'DD/MM/YYYY'``;
* subtracting two dates returns a number of days anywhere in a query, including queries that
  populate or define a table or view. In the body of a SQL function, use ``datediff`` instead;
* ``TRUNCATE`` also works on external tables;
* ``COPY table FROM 'path'`` appends delimited files and supports ``IGNOREHEADER 1``, ``DELIMITER``
  and ``CSV``. The session provides storage access, so ``IAM_ROLE`` and ``REGION`` are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame

from feedmart.plans.sql_dates import rewrite_date_differences, rewrite_date_patterns
from feedmart.schemas import struct
from feedmart.sinks.catalog import Database, identifier, truncate
from feedmart.sources.csv_feeds import CsvDialect, read_csv

# Columns added to the mart's tables at load time; they are not present in COPY source files.
METADATA_COLUMNS = "line_id feed_file line_no load_id landed_at part is_copy".split()

_FLAGS = re.IGNORECASE | re.DOTALL
_COMMENT = r"--[^\n]*|/\*.*?\*/"
# Match strings, quoted identifiers and comments first so their contents are never rewritten.
_QUOTED_OR_COMMENT = rf"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|{_COMMENT}"""
_PUBLIC_SCHEMA = re.compile(
    rf"(?P<schema>(?<![\w.])public\.)|{_QUOTED_OR_COMMENT}", _FLAGS
)
_PARAMETER_MARKER = re.compile(rf"(?<!:):(?P<name>\w+)|{_QUOTED_OR_COMMENT}", _FLAGS)
# Match the part of a statement that precedes its query or function body.
_QUERY_START = (
    r"[\s(]*(?:select|values|with(?!\s+(?:schema|\w+properties)\b))\b|\Afrom\b"
)
_QUERY_PREFIX = re.compile(
    rf"(?>{_QUOTED_OR_COMMENT}|\w+|.)*?(?:(?P<function>return\b)|(?={_QUERY_START}))",
    _FLAGS,
)
_STATEMENT = re.compile(rf"(?:{_QUOTED_OR_COMMENT}|[^;])+", _FLAGS)
_LEADING_COMMENTS = re.compile(rf"\A(?:\s|{_COMMENT})*", _FLAGS)
_TARGET = r"(?P<table>[\w.`]+)\s*(?:\((?P<columns>[\w\s,`]+)\))?\s*"
_TRUNCATE = re.compile(r"truncate\s+(?:table\s+)?(?P<table>[\w.`]+)\s*", _FLAGS)
_COPY = re.compile(
    rf"copy\s+{_TARGET}from\s+(?:'(?P<path>[^']*)'|:(?P<marker>\w+))(?P<options>.*)",
    _FLAGS,
)
_COPY_OPTION = re.compile(
    r"(?P<header>ignoreheader\s+(?:as\s+)?1\b)|delimiter\s+(?:as\s+)?'(?P<delimiter>[^']+)'"
    r"|(?P<quoted>\bcsv\b)|(?:iam_role|region)\s+'[^']*'",
    _FLAGS,
)


def read_bundled_script(name: str) -> str:
    """Return the text of a SQL script bundled with the library."""
    return (
        resources.files(__package__)
        .joinpath("scripts", f"{name}.sql")
        .read_text("utf-8")
    )


def query_frames(
    query: str, tables: Mapping[str, DataFrame], **parameters: object
) -> DataFrame:
    """Run ``query`` against named DataFrames, binding ``parameters`` to its ``:name`` markers.

    Table names are scoped to this query and do not shadow tables or views elsewhere in the session.
    """
    spark = next(iter(tables.values())).sparkSession
    ctes = ", ".join(f"{identifier(name)} AS (TABLE {{{name}}})" for name in tables)
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", parameters, **tables)


class SqlConsole:
    """Runs SQL statements with ``database`` as the current database."""

    def __init__(self, database: Database) -> None:
        self.database = database
        self.spark = database.spark

    def run(self, script: str, **parameters: object) -> DataFrame:
        """Run the statements in ``script`` in order and return the result of the last one.

        ``parameters`` are bound to ``:name`` markers, never interpolated into the SQL text.
        """
        fragments = (
            _LEADING_COMMENTS.sub("", text) for text in _STATEMENT.findall(script)
        )
        statements = [text for text in fragments if text]
        if not statements:
            raise ValueError("there is no statement to run")
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(identifier(self.database.name))
        try:
            return [self._execute(text, parameters) for text in statements][-1]
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def _execute(self, statement: str, parameters: Mapping[str, object]) -> DataFrame:
        qualifier = f"{identifier(self.database.name)}."
        statement = _PUBLIC_SCHEMA.sub(
            lambda m: qualifier if m["schema"] else m[0], statement
        )
        if truncate_match := _TRUNCATE.fullmatch(statement):
            return truncate(self.spark, truncate_match["table"])
        if copy_match := _COPY.fullmatch(statement):
            df = self._read_copied(
                copy_match, copy_match["path"] or parameters[copy_match["marker"]]
            )
            target = f"{copy_match['table']} ({', '.join(map(identifier, df.columns))})"
            return self.spark.sql(f"INSERT INTO {target} TABLE {{rows}}", rows=df)
        if prefix_match := _QUERY_PREFIX.match(statement):
            body = statement[prefix_match.end() :]
            if prefix_match["function"]:
                body = rewrite_date_patterns(self.spark, f"SELECT ({body}\n)")[
                    len("SELECT (") : -2
                ]
            else:
                body = self._respell_dates(body, parameters)
            statement = prefix_match[0] + body
        return self.spark.sql(statement, dict(parameters) or None)

    def _respell_dates(self, query: str, parameters: Mapping[str, object]) -> str:
        """Rewrite date expressions for Spark, using typed nulls for parameters during analysis."""
        placeholders = {}

        def replace_marker(match: re.Match) -> str:
            if (name := match["name"]) not in parameters:
                return match[0]
            ((_, data_type),) = self.spark.sql(
                f"SELECT :{name}", dict(parameters)
            ).dtypes
            return placeholders.setdefault(
                match[0], f"/*{name}*/CAST(NULL AS {data_type})"
            )

        query = _PARAMETER_MARKER.sub(replace_marker, query)
        query = rewrite_date_differences(
            self.spark, rewrite_date_patterns(self.spark, query)
        )
        for marker, placeholder in placeholders.items():
            query = query.replace(placeholder, marker)
        return query

    def _read_copied(self, match: re.Match, path: str) -> DataFrame:
        if unsupported_options := _COPY_OPTION.sub("", match["options"]).strip():
            raise ValueError(f"unsupported COPY options: {unsupported_options}")
        options = {
            m.lastgroup: m[m.lastgroup or 0]
            for m in _COPY_OPTION.finditer(match["options"])
        }
        dialect = CsvDialect(
            delimiter=options.get("delimiter", "," if "quoted" in options else "|"),
            quote='"' if "quoted" in options else "",
            header="header" in options,
        )
        table = self.spark.table(match["table"])
        if match["columns"]:
            table = table.select(
                *(name.strip() for name in match["columns"].split(","))
            )
        else:
            table = table.drop(*METADATA_COLUMNS)
        schema = struct(**{field.name: field.dataType for field in table.schema})
        return read_csv(self.spark, path, schema, dialect, on_malformed="fail")
