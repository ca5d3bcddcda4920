"""quillstack: a Spark-native archive of saved browser tabs and fetched mail.

The archive ingests tab snapshot files and raw mail messages into four stored
tables (``tab``, ``tab_group``, ``tab_group_tab`` and ``email``), versions named
tab groups by a content fingerprint of their URLs, derives tags, and answers
questions such as "which URLs are in the newest version of this group?" or
"what is the newest matching message from each sender domain?".

Every job is a function from DataFrames to DataFrames built from Spark's own
operators, so the same code runs on a laptop or on a large cluster.

Subpackages:

* ``sources``   - reading landed snapshot files and messages, writing exports
                  and the persisted store.
* ``functions`` - column expressions: fingerprints, mail header and date
                  parsing, base64url decoding, LIKE-term escaping, sizes.
* ``operators`` - table operators: upserts, group versions, tags, mail search,
                  integrity audits, deletes and rehashes, distributed ranking.
* ``plans``     - named jobs that read the input tables from a folder and
                  compose the operators.
* ``streaming`` - Structured Streaming ingestion of snapshots and mail.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
