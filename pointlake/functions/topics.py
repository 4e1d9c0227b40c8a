"""Topic filters with single-level (``+``) and multi-level (``#``) wildcards.

Topics and filters are split on ``/`` into levels that compare exactly (case,
spaces and Unicode matter). ``+`` as a whole level matches one level, which may
be empty; ``#`` as the whole last level matches the remaining levels, none
included, so ``a/#`` matches ``a``. A filter that starts with a wildcard does
not match a topic starting with ``$``. A filter is invalid when it is empty,
when ``#`` is not the whole last level, or when ``+`` is not a whole level.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_SPECIAL = set("\\.[]{}()*+?^$|")


def validate_filter(pattern: str) -> list[str]:
    """Split a filter into levels, raising ``ValueError`` if it is invalid."""
    if not isinstance(pattern, str) or pattern == "":
        raise ValueError("a topic filter must be a non-empty string")
    levels = pattern.split("/")
    for i, level in enumerate(levels):
        if "#" in level and (level != "#" or i != len(levels) - 1):
            raise ValueError(f"'#' must be the whole last level: {pattern!r}")
        if "+" in level and level != "+":
            raise ValueError(f"'+' must be a whole level: {pattern!r}")
    return levels


def _quote(text: str) -> str:
    return "".join("\\" + c if c in _REGEX_SPECIAL else c for c in text)


def filter_regex(pattern: str) -> str:
    """A Java regular expression equivalent to a valid filter (without the ``$`` rule)."""
    levels = validate_filter(pattern)
    multi = levels[-1] == "#"
    body = levels[:-1] if multi else levels
    parts = ["[^/]*+" if level == "+" else _quote(level) for level in body]
    core = "/".join(parts)
    if multi:
        core = f"{core}(?:/.*)?" if body else ".*"
    return f"(?s)\\A{core}\\z"


def literal_prefix(pattern: str) -> str:
    """Text every matching topic starts with: the levels before the first wildcard."""
    levels = validate_filter(pattern)
    fixed = []
    for level in levels:
        if level in ("+", "#"):
            break
        fixed.append(level)
    if len(fixed) == len(levels):
        return pattern
    if levels[len(fixed)] == "#":
        return "/".join(fixed)
    return "/".join(fixed) + "/"


def topic_matches(topic: Column, pattern: str) -> Column:
    """Whether ``topic`` matches the filter ``pattern`` (validated here).

    A filter without wildcards becomes an equality and one with wildcards adds
    a ``startswith`` on its literal prefix, so both reach the Parquet scan as
    pushed filters; the regular expression then decides exactly.
    """
    levels = validate_filter(pattern)
    if "+" not in levels and "#" not in levels:
        return topic == F.lit(pattern)
    cond = topic.rlike(filter_regex(pattern))
    prefix = literal_prefix(pattern)
    if prefix:
        cond = topic.startswith(prefix) & cond
    if levels[0] in ("+", "#"):
        cond = ~topic.startswith("$") & cond
    return cond


def filter_is_valid(topic_filter: Column) -> Column:
    """Column form of ``validate_filter`` for filters stored in a table; never null."""
    levels = F.split(topic_filter, "/", -1)
    n = F.size(levels)
    wrong = F.filter(
        levels,
        lambda level, i: ~(
            (~level.contains("#") | ((level == "#") & (i == n - 1))) & (~level.contains("+") | (level == "+"))
        ),
    )
    return F.coalesce((topic_filter != "") & (F.size(wrong) == 0), F.lit(False))
