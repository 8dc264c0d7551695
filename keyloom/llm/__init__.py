"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and a job that
runs it over the corpus tables in a folder. ``words`` has the shared word
hashing that the Arrow-based operators use inside tasks.
"""
