"""Operators that prepare web-scale text for training language models.

Each module holds one operator with its own parameters; ``queries`` applies the
operators to the tables of a folder. Nothing outside this package imports it.
"""
