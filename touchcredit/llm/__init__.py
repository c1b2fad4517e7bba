"""Operators that turn raw web text into language-model training data.

Each module holds one operator with its own interface; ``queries`` applies them
to the tables of a data folder.  Nothing else in the library imports this package.
"""
