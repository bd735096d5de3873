"""Preparation of training text for language models, as Spark jobs.

Each module holds one operator; :mod:`kirana.llm.queries` applies them to the
tables of a folder.  Nothing else in the library imports this subpackage.
"""
