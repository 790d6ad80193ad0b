"""Training-corpus operators: deduplication, scoring, mixing, sharding and tokenisation of text tables.

Every operator takes DataFrames and column names, keeps hot keys out of single tasks, and writes what it
must reuse to the session's shared checkpoint folder.  ``queries`` applies each one to a folder of tables.
"""
