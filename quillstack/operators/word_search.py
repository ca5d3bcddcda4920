"""Searching texts for all the words of a term.

Words are runs of letters and decimal digits, compared in lower case. The
search is an inverted index built on the fly: words that no search asks for go
before anything is shuffled by text, so a text costs what it has in common
with the searches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstack.functions.text import lower_case


def words(text: Column) -> Column:
    """The words of a text in order, repeats included."""
    return F.regexp_extract_all(lower_case(text), F.lit(r"[\p{L}\p{Nd}]++"), F.lit(0))


def search_words(texts: DataFrame, searches: DataFrame) -> DataFrame:
    """Every text with every search all of whose words it has.

    ``texts`` has ``source``, ``key`` and ``text``, ``searches`` has
    ``search_id`` and ``term``. ``hits`` counts the text's words that are words
    of the term, repeats included. A term without words finds nothing.
    """
    asked = (searches.select("search_id", F.array_distinct(words(F.col("term"))).alias("asked"))
             .select("search_id", F.size("asked").alias("needed"), F.explode("asked").alias("word")))
    found = (texts.select("source", "key", F.explode(words(F.col("text"))).alias("word"))
             .join(asked.select("word").distinct(), "word", "left_semi")
             .groupBy("source", "key", "word").agg(F.count(F.lit(1)).alias("n")))
    return (found.join(asked, "word").groupBy("search_id", "needed", "source", "key")
            .agg(F.count(F.lit(1)).alias("present"), F.sum("n").alias("hits"))
            .where("present = needed").select("search_id", "source", "key", "hits"))
