"""String helpers: LIKE terms, white-space splitting and trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the archive's rules name it: space, tab, CR and LF.
NAME_SPACE_RUN = "[ \\t\\r\\n]+"


def like_term(term: Column) -> Column:
    """Make a search term safe for Spark's LIKE with ``\\`` as escape.

    In a term ``%`` and ``_`` are wildcards and a backslash makes the next
    character literal. Spark only accepts a backslash before ``%``, ``_`` or
    another backslash, so a backslash before any other character is dropped
    (that character is literal anyway) and a trailing lone backslash becomes a
    literal backslash. Escape pairs are read left to right.
    """
    pairs = F.regexp_replace(term, r"(\\[%_\\])|\\([^%_\\])", "$1$2")
    # An odd run of backslashes at the end: the last one escapes nothing.
    return F.regexp_replace(pairs, r"(?<!\\)((?:\\\\)*)\\$", "$1\\\\\\\\")


def contains_pattern(term: Column) -> Column:
    """The LIKE pattern for "contains ``term``" (``%term%``)."""
    return F.concat(F.lit("%"), like_term(term), F.lit("%"))


def lower_case(text: Column) -> Column:
    """Lower-case each character on its own.

    ``lower`` makes two characters of a dotted capital I and picks a capital
    sigma's form by its place in the word; here each has one counterpart.
    """
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def ilike_contains(text: Column, term: Column) -> Column:
    """Case-insensitive "text contains term", with LIKE wildcards in the term."""
    return F.like(lower_case(text), lower_case(contains_pattern(term)))


def pieces(text: Column) -> Column:
    """Every three neighbouring characters of a text in lower case, repeats included."""
    return F.regexp_extract_all(lower_case(text), F.lit("(?s)(?=(...))"), F.lit(1))


#: The characters that English text has most of.
_COMMON = " etaoinsrhl"


def literal_runs(term: Column) -> Column:
    """The stretches of a LIKE term between its wildcards, in lower case; every text containing the term has them all."""
    runs = F.regexp_extract_all(like_term(term), F.lit(r"(?s)(?:\\.|[^\\%_])+"), F.lit(0))
    return F.transform(runs, lambda run: lower_case(F.regexp_replace(run, r"(?s)\\(.)", "$1")))


def telling_piece(term: Column) -> Column:
    """A piece (``pieces``) that every text containing the LIKE term has, or ``''`` if the term implies none.

    It is the one with the fewest common characters, which few other texts are likely to have.
    """
    written = F.transform(literal_runs(term), pieces)
    ranked = F.transform(F.flatten(written), lambda p: F.struct(F.length(F.translate(p, _COMMON, "")), p.alias("piece")))
    return F.coalesce(F.array_max(ranked)["piece"], F.lit(""))


def split_name_words(name: Column) -> Column:
    """Split a name at every run of white space; outer white space gives ``''``."""
    return F.split(name, NAME_SPACE_RUN, -1)


def strip_outer_space(text: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    space = r"[\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"
    return F.regexp_replace(text, f"^{space}+|{space}+$", "")
