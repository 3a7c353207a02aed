"""Structured Streaming jobs.

A job takes a session, its input and a :class:`~tagflow.streaming.run.StreamRun`. It handles
whatever its checkpoint has not seen yet and returns the stored result. How the input is cut into
batches, the order in which it arrives and restarts never change that result.
The ``sql`` folder restates the results in plain SQL, which the tests run on DuckDB.
"""
