"""Operators for preparing language-model training text.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them, with production settings, to the tables of a folder.
Nothing else in the library imports this package.
"""
