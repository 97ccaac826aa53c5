"""Preparing text for training language models.

One module per operator, each a function from DataFrame to DataFrame, with the
job that applies it to a data folder's ``documents`` or ``embeddings`` at the end.
"""
