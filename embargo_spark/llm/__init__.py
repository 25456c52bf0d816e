"""Jobs that turn a document corpus into language-model training data.

Each module holds one operator with its own interface; ``jobs`` holds the whole
jobs of ``(spark, data_dir)`` that apply them to stored tables.  A word is a run
of bytes other than space and the control characters 9 to 13 everywhere here.
"""
