"""Rewrite warehouse SQL date patterns and date subtraction for Spark.

Date subtraction can only be distinguished from other subtraction by operand type. The query is
therefore parsed and analysed by Spark, then edited at the source positions that Spark reports.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Warehouse date pattern tokens, longest match first, mapped to their Spark equivalents.
_PATTERN_PARTS = {
    "YYYY": "yyyy",
    "YY": "yy",
    "MONTH": "MMMM",
    "MON": "MMM",
    "MM": "MM",
    "DDD": "DDD",
    "DD": "dd",
    "HH24": "HH",
    "MI": "mm",
    "SS": "ss",
}
_PATTERN_PART = re.compile("|".join([*_PATTERN_PARTS, "[A-Z]"]), re.IGNORECASE)
_INT_CAST_SUFFIX = " AS INT)"

# A text edit: (start offset, end offset, replacement).
_Edit = tuple[int, int, str]


def to_spark_pattern(pattern: str) -> str:
    """Convert a case-insensitive warehouse date pattern to a Spark datetime pattern."""
    tokens = [token.upper() for token in _PATTERN_PART.findall(pattern)]
    if len(set(tokens) & set(_PATTERN_PARTS)) < len(tokens):
        allowed = ", ".join(_PATTERN_PARTS)
        raise ValueError(
            f"unsupported date pattern {pattern}: use each of {allowed} at most once"
        )
    return _PATTERN_PART.sub(
        lambda match: _PATTERN_PARTS[match.group().upper()], pattern
    )


def rewrite_date_patterns(spark: SparkSession, query: str) -> str:
    """Convert each ``TO_DATE`` and ``TRY_TO_DATE`` pattern in ``query`` to Spark syntax."""
    if "to_date" not in query.lower():
        return query
    edits = set()
    for call in _find_expressions(
        _parse_plan(spark, query), "UnresolvedFunction", "to_date"
    ):
        name = call.nameParts().last().lower()
        arguments = _seq_to_list(call.arguments())
        if name not in ("to_date", "try_to_date") or len(arguments) < 2:
            continue
        start, end = _source_span(arguments[1])
        if arguments[1].nodeName() != "Literal":
            raise ValueError(
                f"unsupported date pattern {query[start:end]}: it must be a literal"
            )
        edits.add((start, end, to_spark_pattern(query[start:end])))
    return _apply_edits(query, edits)


def rewrite_date_differences(spark: SparkSession, query: str) -> str:
    """Cast each date subtraction in ``query`` to an integer number of days.

    Multiple passes are needed: expressions that depend on a subtraction resolve only after its cast.
    """
    analyzer = spark._jsparkSession.sessionState().analyzer()
    while "-" in query:
        edits = []
        exprs = _find_expressions(
            analyzer.execute(_parse_plan(spark, query)), "SubtractDates", " - "
        )
        exprs_in_query = (
            expr for expr in exprs if expr.origin().sqlText().contains(query)
        )
        for start, end in set(map(_source_span, exprs_in_query)):
            if not query.startswith(_INT_CAST_SUFFIX, end):
                edits += [(start, start, " CAST("), (end, end, _INT_CAST_SUFFIX)]
        if not edits:
            break
        query = _apply_edits(query, edits)
    return query


def _parse_plan(spark: SparkSession, query: str) -> JavaObject:
    return spark._jsparkSession.sessionState().sqlParser().parsePlan(query)


def _find_expressions(
    plan: JavaObject, node_name: str, search_text: str
) -> Iterator[JavaObject]:
    """Yield ``node_name`` expressions, pruning subtrees that cannot contain ``search_text``."""
    for child in _seq_to_list(plan.children()) + _seq_to_list(plan.innerChildren()):
        yield from _find_expressions(child, node_name, search_text)
    stack = _seq_to_list(plan.expressions())
    while stack:
        expression = stack.pop()
        expression_text = expression.toString().lower()
        if search_text in expression_text or "..." in expression_text:
            stack += _seq_to_list(expression.children())
            if expression.nodeName() == node_name:
                yield expression


def _seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]


def _source_span(expression: JavaObject) -> tuple[int, int]:
    origin = expression.origin()
    return origin.startIndex().get(), origin.stopIndex().get() + 1


def _apply_edits(text: str, edits: Iterable[_Edit]) -> str:
    for start, end, replacement in sorted(edits, reverse=True):
        text = text[:start] + replacement + text[end:]
    return text
