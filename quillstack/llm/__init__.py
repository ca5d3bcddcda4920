"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text``): finding personal data and secrets, removing repeated lines and
near-duplicate documents, removing benchmark leaks, judging quality, language
and toxicity, counting tokens and packing sequences. ``jobs`` applies them to
the tables of a folder.
"""
