"""Structured Streaming jobs.

Every ``start_*`` function takes a stream source and a folder, stores its checkpoint and results in
that folder, and returns the running query. Restarting with the same folder resumes from the
checkpoint. By default a query processes the available data and stops; pass ``trigger`` to keep it
running.
"""
