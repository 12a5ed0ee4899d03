"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an ``output`` folder, and returns a writer. The caller sets the trigger and
starts it. The folder holds the job's tables and checkpoint, so restarting with the same folder resumes the job.
"""
