"""Preparing web-scale text for language-model training.

Each module holds one operator and the queries that apply it to a folder of
tables. Nothing outside this package imports it.
"""
