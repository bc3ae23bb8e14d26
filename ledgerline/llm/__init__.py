"""Operators that prepare training corpora: scoring, near-duplicate removal,
repeated-passage removal, mixing, packing, archiving and sharding.

Each module holds one operator with a general interface and the job that runs
it over a folder of tables.  Nothing else in the library imports this package.
"""
