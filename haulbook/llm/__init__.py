"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

Unless documented otherwise, each operator takes ``docs``: a DataFrame with an integer ``doc_id``, a string ``text``
and any additional columns. Columns added by an operator replace input columns of the same name.
"""
