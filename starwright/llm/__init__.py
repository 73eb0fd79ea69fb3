"""Operators that prepare text corpora for training language models.

A document DataFrame has an integer `doc_id` and a string `text`. Reporting operators read only
their documented columns and ignore all others. Filtering operators preserve the input schema.
In both cases, extra input columns cannot cause name collisions.
"""
