"""Operators that turn a document corpus into training data for language models.

Each module holds one operator with its own general interface; ``queries``
applies them to the stored tables with production parameters.  Nothing else in
the library depends on this subpackage.
"""
