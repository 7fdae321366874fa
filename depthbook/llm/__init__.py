"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator as plain functions on DataFrames; ``queries``
applies them to a folder of tables. Nothing else in the library imports this
subpackage.
"""
