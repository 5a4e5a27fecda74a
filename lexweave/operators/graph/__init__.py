"""Personalized PageRank and local community detection (Andersen, Chung and Lang, 2006).

A graph is an adjacency list table with ``src`` and an array of ``targets``, without nulls. A
source may span multiple rows. Duplicate edges and self-loops count as ordinary edges.
"""
