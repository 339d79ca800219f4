"""Transformations that prepare a text corpus for LLM training. Nothing else in the library depends on them.

Unless documented otherwise, inputs need an integer `doc_id` column and a `text` column. Extra columns do not affect
the result: they are passed through or dropped, and any that share a name with an output column are overwritten.
"""
