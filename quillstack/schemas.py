"""Explicit schemas of the archive's inputs and stored tables.

Nothing is ever inferred: landed files and messages are read with these
schemas, and the four stored tables are written and read back with them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
NTZ = T.TimestampNTZType()
TS = T.TimestampType()
STRINGS = T.ArrayType(S)

# A landed snapshot file: one row per file with its whole text.
SNAPSHOT_FILE = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", S),
    T.StructField("modified_at", TS),
    T.StructField("content", S),
])

# Parsed shapes of a snapshot file.
ENVELOPE_GROUP = T.StructType([
    T.StructField("name", S),
    T.StructField("tags", STRINGS),
])
ENVELOPE_TAB = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", S),
    T.StructField("url", S),
    T.StructField("favIconUrl", S),
    T.StructField("group", S),
])
ENTRY = T.StructType([
    T.StructField("title", S),
    T.StructField("url", S),
    T.StructField("favicon_url", S),
    T.StructField("group_name", S),
])

# A fetched mail message in the mail service's full format.
_BODY = T.StructType([T.StructField("data", S)])
_LEAF_PART = T.StructType([
    T.StructField("partId", S),
    T.StructField("mimeType", S),
    T.StructField("body", _BODY),
])
_PART = T.StructType([
    T.StructField("partId", S),
    T.StructField("mimeType", S),
    T.StructField("body", _BODY),
    T.StructField("parts", T.ArrayType(_LEAF_PART)),
])
PAYLOAD = T.StructType([
    T.StructField("mimeType", S),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("name", S), T.StructField("value", S)]))),
    T.StructField("body", _BODY),
    T.StructField("parts", T.ArrayType(_PART)),
])
RAW_MESSAGE = T.StructType([
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("fetched_at", TS),
    T.StructField("id", S),
    T.StructField("threadId", S),
    T.StructField("labelIds", STRINGS),
    T.StructField("internalDate", S),
    T.StructField("sizeEstimate", T.LongType()),
    T.StructField("payload", PAYLOAD),
])

# The four stored tables.
TAB = T.StructType([
    T.StructField("id", S),
    T.StructField("title", S),
    T.StructField("url", S),
    T.StructField("favicon_url", S),
    T.StructField("created_at", NTZ),
    T.StructField("updated_at", NTZ),
])
TAB_GROUP = T.StructType([
    T.StructField("id", S),
    T.StructField("name", S),
    T.StructField("tags", STRINGS),
    T.StructField("url_hash", S),
    T.StructField("saved_at", NTZ),
    T.StructField("created_at", NTZ),
    T.StructField("updated_at", NTZ),
])
TAB_GROUP_TAB = T.StructType([
    T.StructField("id", S),
    T.StructField("tab_id", S),
    T.StructField("group_id", S),
    T.StructField("position", T.IntegerType()),
    T.StructField("added_at", NTZ),
])
EMAIL = T.StructType([
    T.StructField("id", S),
    T.StructField("message_id", S),
    T.StructField("sender", S),
    T.StructField("recipient", STRINGS),
    T.StructField("subject", S),
    T.StructField("body", S),
    T.StructField("date", TS),
    T.StructField("labels", STRINGS),
])

STORED_TABLES = {
    "tab": TAB,
    "tab_group": TAB_GROUP,
    "tab_group_tab": TAB_GROUP_TAB,
    "email": EMAIL,
}

# Rows of the stored tables as written, with the place in arrival order that decides between rows of one key.
def _place(*last: T.StructField) -> T.StructType:
    return T.StructType([T.StructField("modified_at", TS), T.StructField("path", S), T.StructField("file_id", T.LongType()), *last])


_LAST_SEEN = T.StructField("last_seen", _place(T.StructField("position", T.IntegerType())))
_FIRST_SEEN = T.StructField("first_seen", _place(T.StructField("group_index", T.IntegerType())))
STORED_ROWS = {
    "tab": T.StructType([*TAB.fields, _LAST_SEEN]),
    "tab_group": T.StructType([*TAB_GROUP.fields, _FIRST_SEEN]),
    "tab_group_tab": T.StructType([*TAB_GROUP_TAB.fields, _FIRST_SEEN]),
    "email": T.StructType([*EMAIL.fields, T.StructField("fetched_at", TS), T.StructField("fetch_seq", T.LongType())]),
}
