"""Writing snapshots back out as envelope files, as the browser extension saves them.

Each usable snapshot becomes one JSON envelope named after its first declared
group name with outer white space removed (``tabs.json`` when there is none
or it is blank, else ``tabs_<name>.json``). The envelope is built inside the
file row with ``to_json``; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstack.functions.text import strip_outer_space
from quillstack.session import stored_copy
from quillstack.sources.snapshot_shapes import usable

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def export_envelopes(parsed: DataFrame) -> DataFrame:
    """One row per usable file: file_id, file_name, json."""
    files = usable(parsed)
    first_name = F.get(F.col("groups"), 0)["name"]
    name = strip_outer_space(first_name)
    blank = name.isNull() | (name == "")
    file_name = F.when(blank, F.lit("tabs.json")).otherwise(F.concat(F.lit("tabs_"), name, F.lit(".json")))
    group_name = F.when(blank, F.lit(None).cast("string")).otherwise(name)
    groups = F.when(blank, F.array().cast("array<struct<name:string,tags:array<string>>>")).otherwise(
        F.array(F.struct(name.alias("name"), F.array().cast("array<string>").alias("tags"))))
    tabs = F.transform(F.col("tabs"), lambda t, i: F.named_struct(
        F.lit("id"), (i + 1).cast("bigint"), F.lit("title"), t["title"], F.lit("url"), t["url"],
        F.lit("favIconUrl"), t["favicon_url"], F.lit("group"), group_name))
    timestamp = F.date_format(F.col("saved_at"), TIMESTAMP_FORMAT)
    envelope = F.struct(timestamp.alias("timestamp"), groups.alias("groups"), tabs.alias("tabs"))
    return files.select("file_id", file_name.alias("file_name"),
                        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("json"))


#: File systems limit names to so many bytes.
NAME_BYTES = 255


def name_on_disk(file_name: str, file_id: int) -> str:
    """``tabs_trip.json`` of file 17 as ``tabs_trip (17).json``, without characters that no file name can have."""
    stem = file_name.removesuffix(".json").replace("/", "_").replace("\0", "_")
    end = f" ({file_id}).json"
    return stem.encode()[:NAME_BYTES - len(end)].decode(errors="ignore") + end


def single_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch, each made when it is its turn: a batch can hold thousands of whole files."""
    for i in range(batch.num_rows):
        yield {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}


def write_exports(exports: DataFrame, folder: str) -> DataFrame:
    """Write each snapshot as one text file in ``folder``, named after its group, and return the rows of ``exports``.

    Names repeat, so the file's id follows the name. Tasks write their own
    rows and pass them on, so the snapshots are parsed once; a task that runs
    again writes the same files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        files.create_dir(base)
        for batch in batches:
            for row in single_rows(batch):
                with files.open_output_stream(f"{base}/{name_on_disk(row['file_name'], row['file_id'])}") as out:
                    out.write(row["json"].encode())
            yield batch

    return stored_copy(exports.mapInArrow(write, exports.schema), "exports")
