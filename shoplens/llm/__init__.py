"""Operators that prepare text and vectors for training language models.

Each module holds one operator as DataFrame -> DataFrame functions with its
parameters as arguments, and the job that applies it to a folder of tables.
Nothing else in the library imports this subpackage.
"""
