"""Column expressions for HTTP request fields: method, target, referrer, status and user agent."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions.text import ascii_lower, null_if_empty, remove_substrings

# Maps each aggregate column to the HTTP method it counts.
COUNTED_METHODS = {"no_get": "GET", "no_post": "POST", "no_head": "HEAD"}
# Substrings that the raw layer strips from targets and referrers.
STRIPPED_PAIR = "?="
STRIPPED_CHARACTERS = ("%", ",", "-")
# Placeholders for a missing value in server logs and a missing referrer in the raw layer.
NOT_LOGGED = "-"
NO_REFERRER = "NA"

# User-agent keywords for each device class. The first matching class takes precedence.
DEVICE_KEYWORDS = {
    "crawler": ("bot", "spider", "crawl"),
    "tablet": ("tablet",),
    "phone": ("mobile",),
}
# Path prefixes of static assets, which browsers fetch automatically when rendering a page.
STATIC_PREFIXES = ("/media/", "/assets/")


def extract_method(request_line: Column) -> Column:
    return null_if_empty(F.substring_index(request_line, " ", 1))


def extract_target(request_line: Column) -> Column:
    return null_if_empty(F.get(F.split(request_line, " ", 3), 1))


def strip_characters(text: Column) -> Column:
    """Apply the raw layer's lossy cleanup: ``/a?=b%20c?page=1`` becomes ``/ab20c?page=1``.

    `STRIPPED_PAIR` is removed first, so any new occurrence formed by removing other characters is preserved.
    """
    return null_if_empty(remove_substrings(text, STRIPPED_PAIR, *STRIPPED_CHARACTERS))


def mark_missing_referrer(referrer: Column) -> Column:
    return F.when(referrer != NOT_LOGGED, referrer).otherwise(NO_REFERRER)


def referrer_flag(referrer: Column) -> Column:
    return F.when(referrer != NO_REFERRER, "Y").otherwise("N")


def extract_path(target: Column) -> Column:
    """Return the request target without its query string."""
    return F.substring_index(target, "?", 1)


def section_of(target: Column) -> Column:
    """Return the first path segment: empty for the home page, null if the target is not a path."""
    first_segment = F.substring_index(extract_path(target), "/", 2)
    return F.when(target.startswith("/"), F.substring_index(first_segment, "/", -1))


def is_static(target: Column) -> Column:
    return _any_of([target.startswith(prefix) for prefix in STATIC_PREFIXES])


def host_of(url: Column) -> Column:
    """Return the URL's lowercase hostname without the port, or null if it has no host."""
    return null_if_empty(ascii_lower(F.regexp_extract(url, "://([^/?#:]*)", 1)))


def is_success(status: Column) -> Column:
    return status.between(200, 399)


def is_failure(status: Column) -> Column:
    return status.between(400, 599)


def is_server_error(status: Column) -> Column:
    return status.between(500, 599)


def device_class(user_agent_lower: Column) -> Column:
    """Classify a lowercase user agent as ``unknown``, ``crawler``, ``tablet``, ``phone`` or ``other``."""
    class_expr = F.when(
        user_agent_lower.isNull() | user_agent_lower.isin("", NOT_LOGGED), "unknown"
    )
    for label, keywords in DEVICE_KEYWORDS.items():
        class_expr = class_expr.when(
            _any_of([user_agent_lower.contains(keyword) for keyword in keywords]), label
        )
    return class_expr.otherwise("other")


def method_count_aggs() -> list[Column]:
    """Return aggregate expressions that count rows for each ``method`` in `COUNTED_METHODS`."""
    return [
        F.count_if(F.col("method") == method).alias(name)
        for name, method in COUNTED_METHODS.items()
    ]


def method_sum_aggs(where: Column | None = None) -> list[Column]:
    """Return aggregate expressions that sum each method count column, optionally filtered by `where`."""
    condition = F.lit(True) if where is None else where
    return [
        F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0)).alias(name)
        for name in COUNTED_METHODS
    ]


def counted_requests() -> Column:
    """Return the row-wise sum of the method count columns."""
    return reduce(operator.add, map(F.col, COUNTED_METHODS))


def _any_of(conditions: list[Column]) -> Column:
    return reduce(operator.or_, conditions)
