"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``queries`` applies
them to whole tables. Rows may hold nulls, repeated rows and extra columns
of any name: operators that return whole rows carry them in one struct, so
no column of the input can clash with a working column.
"""
