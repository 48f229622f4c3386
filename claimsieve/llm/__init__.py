"""Preparation of text corpora for training language models.

Each module is one operator with its own DataFrame interface; `queries`
applies them to the tables of a data folder.
"""
