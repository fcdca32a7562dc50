"""Structured Streaming jobs over the poll log and the result-file archive.

All of them keep their progress in a checkpoint under the shared work folder,
so a stopped query restarts where it left off, and every sink is written per
batch id so that a replayed micro-batch rewrites, rather than repeats, its output.
"""
