"""larkspur: batch and streaming analytics jobs written as Spark DataFrame plans.

Sub-packages:

* ``sources``   – readers for raw text, delimited, dictionary, XML and message inputs,
                  stream sources and idempotent sinks.
* ``functions`` – column expressions (tokenizers, log-line parsing, geo distance, digests).
* ``operators`` – reusable DataFrame -> DataFrame operators (aggregates, top-k, BFS,
                  item similarity, sliding windows, heavy hitters).
* ``plans``     – complete batch jobs: each takes a SparkSession and the folder holding
                  the input tables and returns the result DataFrame.
* ``streaming`` – the same jobs fed by Structured Streaming, resumable from a checkpoint.
"""

from larkspur.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
