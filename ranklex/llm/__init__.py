"""Preparing text corpora for training language models.

Near and exact duplicates, language labels, benchmark passages, site
boilerplate, source mixing, sharding, web archives and main-text extraction,
each as a function from DataFrames to a DataFrame.  ``jobs`` applies them to a
folder of tables.  Nothing else in the package imports this subpackage.
"""
