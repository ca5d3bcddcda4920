"""The group fingerprint: a content hash of a group's URL multiset.

The fingerprint is the lower-case hex SHA-256 of the URLs sorted ascending in
byte order and concatenated with no separator. Order is ignored, repeats
count, ``[ab, c]`` and ``[a, bc]`` collide, and ``[]`` hashes the empty string.
It is computed inside the row (no shuffle) and stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

EMPTY_LIST_HASH = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

# The SQL body of calculate_group_hash. NULL elements are skipped by
# array_join, and a NULL array gives NULL.
GROUP_HASH_SQL_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION calculate_group_hash(urls ARRAY<STRING>)
RETURNS STRING
RETURN sha2(array_join(array_sort(urls), ''), 256)
"""


def group_hash(urls: Column) -> Column:
    """Fingerprint of an ``array<string>`` column of URLs."""
    return F.sha2(F.array_join(F.array_sort(urls), ""), 256)


def content_id(text: Column) -> Column:
    """Content id of a natural key: lower-case hex SHA-256 of its UTF-8 bytes."""
    return F.sha2(text, 256)


def register_group_hash(spark: SparkSession) -> None:
    """Make ``calculate_group_hash(urls)`` callable from Spark SQL.

    It is a SQL function, so it runs inside whole-stage code generation with no
    Python worker.
    """
    spark.sql(GROUP_HASH_SQL_FUNCTION)
