"""Preparation of text corpora for training language models.

Each module holds one operation with its own interface; ``queries`` applies
them to the tables of a corpus folder.  All of them are Spark jobs: where a
step needs Python, it runs on Arrow batches inside tasks.
"""
