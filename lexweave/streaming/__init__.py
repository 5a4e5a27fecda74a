"""Incrementally update counts, models and rankings as batches of files arrive.

Each class manages a state folder containing its tables and streaming checkpoint. Restarting with
the same folder resumes from that checkpoint, so each batch is applied exactly once.
"""
