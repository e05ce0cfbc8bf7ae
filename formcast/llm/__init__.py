"""Operators that clean, measure, index and pack text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns a DataFrame;
``jobs`` applies them to the tables of a data folder.
"""
