"""Prepare text for language model training: filter, deduplicate, pseudonymize, format and pack.

Operators take and return DataFrames. Unless documented otherwise, an operator treats each input
row as a separate document even if its id is null or duplicated, treats null text as an empty
string, and overwrites any input column with the same name as an output column.
"""
