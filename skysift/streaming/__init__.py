"""Structured Streaming versions of the batch jobs.

Each job takes streaming DataFrames and a ``StreamTarget``, and returns the running query.
Restarting with the same target resumes the job without losing or duplicating rows. No job uses a
watermark, because late-arriving readings must never be dropped.
"""
