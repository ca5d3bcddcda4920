"""URL rewriting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quillstack.functions.text import lower_case


def _parts(url: Column) -> tuple[Column, Column, Column]:
    """What stands before the query, the query's parameters as written, and the fragment with its ``#``."""
    before_fragment = F.regexp_extract(url, r"^([^#]*)", 1)
    query = F.regexp_extract(before_fragment, r"^[^?]*\?(.*)$", 1)
    params = F.when(query == "", F.array().cast("array<string>")).otherwise(F.split(query, "&", -1))
    return F.substring_index(before_fragment, "?", 1), params, F.regexp_extract(url, r"(#.*)$", 1)


def _is(name: str, param: Column) -> Column:
    return F.substring_index(param, "=", 1) == name


def with_query_param(url: Column, name: str, value: Column) -> Column:
    """Set query parameter ``name`` of ``url`` to ``value``.

    The first parameter with that name is replaced and any others removed; if
    there is none, it is added last to the query. A ``#fragment`` stays last.
    All other text of the query is kept exactly as written.
    """
    base, params, fragment = _parts(url)
    first = F.array_position(F.transform(params, lambda p: F.substring_index(p, "=", 1)), F.lit(name))
    setting = F.concat(F.lit(name + "="), value)
    replaced = F.filter(F.transform(params, lambda p, i: F.when(~_is(name, p), p).when(i + 1 == first, setting)),
                        lambda p: p.isNotNull())
    new_params = F.when(first > 0, replaced).otherwise(F.array_append(params, setting))
    return F.concat(base, F.lit("?"), F.array_join(new_params, "&"), fragment)


def without_query_param(url: Column, name: str) -> Column:
    """``url`` without any query parameter ``name``; an empty query loses its ``?``. All other text is kept."""
    base, params, fragment = _parts(url)
    query = F.array_join(F.filter(params, lambda p: ~_is(name, p)), "&")
    return F.concat(base, F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)), fragment)


def web_domain(url: Column) -> Column:
    """Lower-case host of a web address with its port, if any; null for other URLs."""
    return lower_case(F.nullif(F.regexp_extract(url, "^(?i:https?)://([^/?#]+)", 1), F.lit("")))


def without_port(domain: Column) -> Column:
    return F.regexp_replace(domain, ":[0-9]*$", "")


def within_domain(domain: Column, parent: str) -> Column:
    """Whether ``domain`` is ``parent`` or one of its subdomains."""
    return (domain == parent) | domain.endswith("." + parent)


def parent_domains(domain: Column) -> Column:
    """``domain`` and every domain above it: ``a.b.c``, ``b.c``, ``c``."""
    labels = F.split(domain, r"\.", -1)
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
