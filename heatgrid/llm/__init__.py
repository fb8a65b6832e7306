"""Operators that turn a crawled text corpus into training data.

Each module holds one operator over Spark DataFrames. They share a few rules:

* Text is whole: nothing is cut to a prefix, and no row is dropped to escape skew.
* A null text counts as an empty one.
* Columns an operator adds replace input columns of the same name; all other
  columns pass through.
* Tables used more than once are written below ``spark.checkpoint.dir``.
"""
