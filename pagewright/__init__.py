"""pagewright: Spark jobs for multi-site web publishing, traffic and login data.

Every job is a function from DataFrames to DataFrames, so one plan handles
all sites at once and Catalyst decides the physical strategy.

Subpackages:
  sources    declared schemas and readers for the input tables
  functions  Column expressions shared by the jobs (paths, text, clients, JSON)
  operators  the table-level jobs (publishing, routing, throttle, docs, kv)
  plans      reports composed from the operators
  streaming  Structured Streaming versions of the log jobs
"""

from pagewright.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
