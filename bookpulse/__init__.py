"""bookpulse: book-review analytics as Spark DataFrame jobs.

Operators take and return DataFrames; they never create or stop a session.
``bookpulse.plans.jobs`` wires them to stored tables, one function per job.
"""

__version__ = "0.1.0"
