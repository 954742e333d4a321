"""Structured Streaming jobs: market rows or archive deliveries arriving as files.

Each job keeps its progress in a checkpoint folder on shared storage.  Stopping
and restarting a job with the same checkpoint resumes after the last committed
batch, so no input file is lost or counted twice.
"""
