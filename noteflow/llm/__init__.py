"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general DataFrame interface and the job that runs
it over a whole table of a data folder.
"""
