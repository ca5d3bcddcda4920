"""Web pages as WARC files, and an index of all captures by address and time.

Spark writes and reads the archive files: a WARC record ends with two line
breaks, so it is a "line" of text with that separator. Pages with the payload
of an earlier page are stored as revisits of it, without the payload.

The index is merged from sorted runs. Every task that reads archive files
sorts its own captures; the runs are then cut at common bounds, and each range
merges its pieces of all runs with a loser tree. The ranges follow one another
in the order of addresses, so each address has its whole history in one place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quillstack.session import stored_copy

LINE = "\r\n"
RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Smaller payloads are always stored.
LEAST_SHARED_BYTES = 100

#: Captures that one task sorts or merges at once.
RUN_CAPTURES = 100_000

CAPTURE = ("url_key string, captured_at timestamp, page_id long, url string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string")


def url_key(url: Column) -> Column:
    """Sort key of an address: host names from the top domain down, then path and query, without scheme and fragment."""
    plain = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.lower(F.regexp_extract(plain, "^[^/?]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(plain, "^[^/?]*(.*)$", 1))


def _with_originals(pages: DataFrame) -> DataFrame:
    """``pages`` with ``refers_to``: the first page with the same payload, if that is another one."""
    facts = pages.select("page_id", "payload_digest", F.octet_length("html").alias("size")).where(
        F.col("size") >= LEAST_SHARED_BYTES)
    shared = facts.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where(
        "pages > 1").drop("pages")
    revisits = facts.join(shared, "payload_digest").where("page_id <> refers_to").select(
        "page_id", "payload_digest", "refers_to").distinct()
    return pages.join(revisits, ["page_id", "payload_digest"], "left")


def write_archive(pages: DataFrame, folder: str, captured_at: dt.datetime | None = None) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped WARC files in ``folder``.

    A null ``html`` is an empty payload; a null ``url`` gives a record without
    an address. The time of a capture is ``pages.captured_at`` if there is such
    a column, else the argument (by default now). Of equal payloads of at least
    ``LEAST_SHARED_BYTES`` bytes, that with the smallest ``page_id`` is stored.
    """
    now = F.lit(captured_at or dt.datetime.now(dt.timezone.utc))
    time = F.coalesce("captured_at", now) if "captured_at" in pages.columns else now
    html = F.coalesce("html", F.lit(""))
    plain = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20").alias("url"), html.alias("html"),
                         F.sha2(html.cast("binary"), 256).alias("payload_digest"),
                         F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("time"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])),
                    F.octet_length("html"), F.lit(RECORD_END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    record = F.concat_ws(  # leaves out fields without a value
        LINE, F.lit("WARC/1.1"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.format_string("<urn:page:%s>", "page_id")), field("WARC-Date", F.col("time")),
        field("WARC-Target-URI", F.col("url")), field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(revisit, field("WARC-Refers-To", F.format_string("<urn:page:%s>", "refers_to"))),
        F.when(revisit, field("WARC-Profile", F.lit(PROFILE))),
        F.lit("Content-Type: application/http; msgtype=response"),
        field("Content-Length", F.octet_length("block").cast("string")))
    records = _with_originals(plain).withColumn("block", block).select(F.concat(record, F.lit(RECORD_END), "block"))
    records.write.text(folder, compression="gzip", lineSep=RECORD_END)


def _records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Header fields, HTTP header and payload of each record of whole files, which come cut at RECORD_END."""
    end, read = RECORD_END.encode(), bytearray()

    def read_on() -> bool:
        chunk = next(chunks, None)
        if chunk is not None:
            read.extend(chunk)
            read.extend(end)
        return chunk is not None

    while True:
        while not read.strip() or end not in read.lstrip():
            if not read_on():
                return
        header, _, block = bytes(read.lstrip()).partition(end)
        fields = dict(line.split(": ", 1) for line in header.decode().split(LINE)[1:])
        size = int(fields["Content-Length"])
        read[:] = block
        while len(read) < size:
            if not read_on():
                raise ValueError(f"incomplete record {fields['WARC-Record-ID']}")
        http, _, payload = bytes(read[:size]).partition(end)
        del read[:size]
        yield fields, http, payload


def _capture(fields: dict[str, str], http: bytes, payload: bytes) -> dict:
    """A capture's entry in the index, its digest taken from the payload where that is stored."""
    def page(name: str) -> int | None:
        value = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(value) if value.lstrip("-").isdigit() else None

    size, digest = int(http.rsplit(b": ", 1)[1]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and (size, digest) != (len(payload), sha256(payload).hexdigest()):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"captured_at": dt.datetime.fromisoformat(fields["WARC-Date"]), "page_id": page("WARC-Record-ID"),
            "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest}


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture in the archive files of ``folder``, after a check of its payload."""
    struct = StructType.fromDDL(CAPTURE.split(", ", 1)[1])
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for record in _records(value.as_py() for batch in batches for value in batch.column(0)):
            found.append(_capture(*record))
            if len(found) == 1000:
                yield pa.RecordBatch.from_pylist(found, schema=arrow)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema=arrow)

    chunks = spark.read.text(folder, lineSep=RECORD_END).select(F.col("value").cast("binary"))
    return chunks.mapInArrow(run, struct).select(url_key(F.col("url")).alias("url_key"), "*")


class LoserTree:
    """Merges sorted sequences: each inner node remembers the loser of its match, so a step replays one path."""

    def __init__(self, runs: list[list]):
        self.rest = [iter(run) for run in runs]
        self.heads = [next(run, None) for run in self.rest]
        self.losers = [0] * len(runs)
        winners = [0] * len(runs) + list(range(len(runs)))
        for node in range(len(runs) - 1, 0, -1):
            a, b = winners[2 * node:2 * node + 2]
            winners[node], self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        self.winner = winners[1] if len(runs) > 1 else 0

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and x <= y)

    def __iter__(self) -> Iterator:
        while self.heads and self.heads[self.winner] is not None:
            yield self.heads[self.winner]
            winner = self.winner
            self.heads[winner] = next(self.rest[winner], None)
            node = (winner + len(self.heads)) // 2
            while node:
                if self._before(self.losers[node], winner):
                    winner, self.losers[node] = self.losers[node], winner
                node //= 2
            self.winner = winner


_ORDER = ["url_key", "captured_at", "page_id"]


def _sort_keys(table: pa.Table) -> list[tuple]:
    keys, times, pages = (table.column(name) for name in _ORDER)
    return [(key, time, page is not None, page or 0, i) for i, (key, time, page) in enumerate(
        zip(keys.to_pylist(), times.cast("int64").to_pylist(), pages.to_pylist()))]


def capture_histories(captures: DataFrame, run_captures: int = RUN_CAPTURES) -> DataFrame:
    """``captures`` in the order of address, time and page, with ``place``, which rises in that order.

    No task holds more than about ``run_captures`` captures, whatever address
    they belong to.
    """
    struct = StructType.fromDDL(CAPTURE)
    with_run = StructType.fromDDL(f"{CAPTURE}, run long, step long")
    arrow = to_arrow_schema(struct)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, run = [], TaskContext.get().partitionId() << 32
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= run_captures:
                yield from sorted_run(held, run)
                held, run = [], run + 1
        if held:
            yield from sorted_run(held, run)

    def sorted_run(held: list[pa.RecordBatch], run: int) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        table = table.take([key[-1] for key in sorted(_sort_keys(table))])
        steps = pa.array(range(table.num_rows), pa.int64())
        yield from table.append_column("run", pa.array([run] * len(steps), pa.int64())).append_column("step", steps).to_batches()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held)
            runs: dict[int, list[tuple]] = {}
            for run, key in zip(table.column("run").to_pylist(), _sort_keys(table)):
                runs.setdefault(run, []).append(key)
            order = [key[-1] for key in LoserTree(list(runs.values()))]
            yield from table.select(arrow.names).take(order).to_batches()

    runs = stored_copy(captures.select(*struct.names).mapInArrow(sort, with_run), "capture-runs")
    ranges = -(-runs.count() // run_captures) or 1
    cut = runs.repartitionByRange(ranges, *_ORDER).sortWithinPartitions("run", "step")
    return cut.mapInArrow(merge, struct).withColumn("place", F.monotonically_increasing_id())
