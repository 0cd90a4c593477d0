"""Operators that prepare web-scale text for language-model training.

Each module holds one operator: a function of DataFrames with its own
parameters and full output.  ``subflow.llm.jobs`` applies them to the tables
of a corpus folder (``documents``, ``pages``, ``labels``, ``benchmark``).
"""
