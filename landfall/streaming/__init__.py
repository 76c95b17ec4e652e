"""Structured Streaming sources, sinks and jobs.

Transforms are shared with the batch jobs: a stream is decoded, filtered and counted by the
same functions, and Spark keeps running state in the checkpoint's state store.
"""
