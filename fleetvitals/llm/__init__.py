"""Operators that prepare documents and web pages for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame. ``queries``
applies them to a folder of tables with production parameters.
"""
