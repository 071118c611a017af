"""Operators that prepare text for language-model training: filters, scans, dedup, tokens and sharding.

Each module holds one operator. It takes DataFrames and column names and
returns a DataFrame; ``queries`` applies the operators to the tables of a
folder. Nothing else in the package imports this subpackage.
"""
