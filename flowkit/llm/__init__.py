"""Operators for preparing large text collections for model training.

Every module holds one operator with a general interface over DataFrames;
``jobs`` applies them to whole tables of a folder.  Nothing outside this
subpackage imports it.
"""
