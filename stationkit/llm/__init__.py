"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents, web pages or
vectors; ``jobs`` applies them to whole tables. Null texts count as empty,
repeated rows are processed like any other row, and extra columns of the
input never disturb an operation.
"""
