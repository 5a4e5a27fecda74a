"""Batch jobs that read text files, write output files and return the result as a DataFrame.

Jobs fail on malformed input lines unless ``drop_malformed`` is set. Jobs that accept ``replace``
require an unused output directory unless it is set.
"""
