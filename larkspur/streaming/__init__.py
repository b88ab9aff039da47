"""Structured Streaming forms of the jobs.

Every job reads an unbounded source, writes through an idempotent sink keyed by the
micro-batch id (so a batch replayed after a failure rewrites exactly what it wrote
before), and keeps its progress in a checkpoint folder, so a restarted job resumes where
it stopped. Each ``*_job`` function takes a streaming DataFrame, an output folder and a
checkpoint folder and returns the started query; the matching ``read_*`` function returns
the job's current result from the output folder.
"""
