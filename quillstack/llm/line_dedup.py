"""Removing passages of lines that other documents have already.

Every document is a sequence of line ids. A suffix array over all sequences,
built by distributed prefix doubling, ranks the positions by the lines that
follow them: one line first, then two, four and so on, each rank from a pair
of ranks of the round before. Positions that share the lines of a passage of
at least ``MIN_WORDS`` words stand together in that order, an interval of
common prefixes. The first of them is the original; the passages at the
others are deleted. Compared are the shortest passages from each line on and
up to each line, which together cover every line of a repeated run.

Two things keep the array small. A passage can only repeat if each of its
lines does, so only stretches of repeated lines with enough words take part.
And doubling ends once two overlapping ranks cover the longest passage
needed, at most a few rounds, however long the runs are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstack.session import stored_copy

MIN_WORDS = 50
#: What separates words.
_SPACE = " \t\n\v\f\r"


def _line_table(docs: DataFrame) -> DataFrame:
    """Lines with a word: document, line number, place among them, id (two hashes) and words."""
    lines = F.filter(
        F.transform(F.split("text", "\n"), lambda line, n: F.struct(n.alias("line"), F.trim(line).alias("text"))),
        lambda x: F.trim(x["text"], F.lit(_SPACE)) != "")
    listed = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("copy"), F.posexplode(lines).alias("place", "x"))
    return listed.select("doc_id", "copy", "place", "x.line", F.xxhash64("x.text").alias("id"),
                         F.hash("x.text").alias("check"),
                         F.size(F.split(F.trim("x.text", F.lit(_SPACE)), f"[{_SPACE}]+")).alias("words"))


def _stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """Positions in stretches of repeated lines that are long enough.

    ``need`` is the number of lines that make up ``min_words`` words from
    here, null where the stretch ends before. ``back`` is the same for the
    lines up to here, null also where ``need`` of the first of them already
    names that passage. A row listed twice counts once.
    """
    repeated = lines.groupBy("id", "check").agg(F.count("*").alias("n")).where("n > 1").select("id", "check")
    # Read back, the counts leave the join free to split a line that a large share of the documents has.
    repeated = stored_copy(repeated, "repeated")
    doc = Window.partitionBy("doc_id", "copy").orderBy("place")
    stretch = Window.partitionBy("doc_id", "copy", "stretch")
    rows = lines.join(repeated, ["id", "check"])
    rows = rows.withColumn("again", F.coalesce(F.lag("place").over(doc) == F.col("place"), F.lit(False))).where("not again")
    rows = rows.withColumn("stretch", F.col("place") - F.row_number().over(doc))
    rows = rows.withColumn("before", F.sum("words").over(stretch.orderBy("place")) - F.col("words"))
    rows = rows.withColumn("total", F.sum("words").over(stretch)).where(F.col("total") >= min_words)
    rows = rows.withColumn("after", F.col("total") - F.col("before") - F.col("words"))
    onward = stretch.orderBy("before").rangeBetween(0, min_words - 1)
    backward = stretch.orderBy("after").rangeBetween(0, min_words - 1)
    need = F.when(F.col("total") - F.col("before") >= min_words, F.count("*").over(onward))
    # Without its last line, the passage up to here still has enough words: no passage from a line on is the same.
    longer = F.col("before") - F.min("before").over(backward) >= min_words
    return rows.withColumn("need", need).withColumn("back", F.when(longer, F.count("*").over(backward))).select(
        "doc_id", "copy", "stretch", "place", "line", "id", "check", "need", "back")


def _ranked(rows: DataFrame, *keys: str) -> DataFrame:
    """Replace ``keys`` by ``rank``, which orders the rows as the keys do and is equal where they are.

    Keys that only one row has are dropped, with their row: nothing repeats there.
    """
    repeated = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys)
    order = stored_copy(repeated.orderBy(*keys).withColumn("rank", F.monotonically_increasing_id()), "order")
    return rows.join(order, list(keys)).drop(*keys)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of passages: ``doc_id``, ``copy`` (hash of the text) and ``cuts``.

    ``cuts`` lists the first and last line number of each run to delete, in
    order. Documents come in the order of their ids.
    """
    at = ["doc_id", "copy", "stretch", "place"]
    positions = stored_copy(_stretches(stored_copy(_line_table(docs), "lines"), min_words), "positions")
    # A passage of n lines is known by the ranks of its first and last 2^k lines, 2^k <= n < 2^(k+1).
    up_to_here = F.struct((F.col("place") - F.col("back") + 1).cast("int").alias("place"), F.col("back").alias("need"))
    passages = positions.select("doc_id", "copy", "stretch", F.inline(F.array(F.struct("place", "need"), up_to_here)))
    passages = passages.where("need is not null")
    longest = passages.agg(F.max("need")).first()[0] or 0
    ranks = stored_copy(_ranked(positions.select(*at, "id", "check"), "id", "check"), "ranks")
    following = Window.partitionBy("doc_id", "copy", "stretch").orderBy("place")
    keyed, width = None, 1
    while width <= longest:
        wanted = passages.where(F.col("need").between(width, 2 * width - 1))
        first = wanted.join(ranks.withColumnRenamed("rank", "first"), at)
        last = ranks.select("doc_id", "copy", "stretch", F.col("place").alias("last_place"), F.col("rank").alias("last"))
        found = (first.withColumn("last_place", F.col("place") + F.col("need") - width)
                 .join(last, ["doc_id", "copy", "stretch", "last_place"]).select(*at, "need", "first", "last"))
        keyed = found if keyed is None else keyed.unionByName(found)
        width *= 2
        if width <= longest:
            # The rank of the lines that follow the first half, if they are still in the stretch.
            ahead = F.first(F.struct("place", "rank")).over(following.rangeBetween(width // 2, width // 2))
            pairs = ranks.withColumn("next", ahead["rank"]).where("next is not null").withColumnRenamed("rank", "here")
            ranks = stored_copy(_ranked(pairs, "here", "next"), "ranks")
    if keyed is None:
        keyed = passages.select(*at, "need", F.lit(0).alias("first"), F.lit(0).alias("last"))
    keyed = stored_copy(keyed, "passages")
    interval = ["need", "first", "last"]
    originals = keyed.groupBy(*interval).agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "copy", "place")).alias("original")).where("n > 1")
    originals = stored_copy(originals, "originals")  # as with the lines, for a passage that very many documents have
    later = keyed.join(originals, interval).where(F.struct("doc_id", "copy", "place") != F.col("original"))
    return _runs(positions, later.select(*at, "need"))


def _runs(positions: DataFrame, later: DataFrame) -> DataFrame:
    """Merge overlapping passages into runs of lines, listed per document."""
    so_far = (Window.partitionBy("doc_id", "copy", "stretch").orderBy("place")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    at = ["doc_id", "copy", "stretch", "place"]
    covered = (positions.drop("need", "back").join(later.groupBy(*at).agg(F.max("need").alias("need")), at, "left")
               .withColumn("upto", F.max(F.col("place") + F.col("need")).over(so_far))
               .where("upto > place"))
    doc = Window.partitionBy("doc_id", "copy").orderBy("place")
    runs = (covered.withColumn("run", F.col("place") - F.row_number().over(doc))
            .groupBy("doc_id", "copy", "run").agg(F.min("line").alias("from"), F.max("line").alias("to")))
    return runs.groupBy("doc_id", "copy").agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("cuts"))


def _kept(lines: Column, cuts: Column) -> Column:
    """The lines between the cuts."""
    def part(n):
        start = F.when(n == 0, 0).otherwise(F.get(cuts, n - 1)["to"] + 1)
        end = F.coalesce(F.get(cuts, n)["from"], F.size(lines))
        return F.slice(lines, start + 1, end - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(cuts)), part))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of passages cut from ``text``, and ``removed_lines``.

    Lines are compared without blanks at their ends; lines without a word
    belong to no passage, but go with a run around them. Every row stays, with
    an empty text if all of it is repeated. Null texts and rows without a
    ``doc_id`` stay as they are, and rows equal in both are cut alike.
    """
    cuts = repeated_passages(docs, min_words)
    rows = docs.select(F.struct("*").alias("doc"))  # so that no other column's name is in the way
    doc = rows["doc"]
    joined = rows.join(cuts, (doc["doc_id"] == cuts["doc_id"]) & (F.xxhash64(doc["text"]) == cuts["copy"]), "left")
    text = F.when(F.col("cuts").isNull(), doc["text"]).otherwise(
        F.array_join(_kept(F.split(doc["text"], "\n"), F.col("cuts")), "\n"))
    removed = F.coalesce(F.aggregate("cuts", F.lit(0), lambda n, c: n + c["to"] - c["from"] + 1), F.lit(0))
    return joined.select(*[(text if c == "text" else doc[c]).alias(c) for c in docs.columns if c != "removed_lines"],
                         removed.alias("removed_lines"))
