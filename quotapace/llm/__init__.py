"""Preparing text for language-model training on Spark.

Each module holds one operator over a table of documents, vectors or pages:
filtering by quality, removing repeated lines, passages and near copies,
keeping benchmarks out, finding secrets, counting tokens, judging URLs,
mixing sources and searching vectors. ``jobs`` applies them to the tables of
a data folder.

Nothing outside this package imports it.
"""
