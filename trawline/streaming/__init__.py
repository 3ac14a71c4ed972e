"""Structured Streaming jobs.

These take the same arguments as the batch jobs. Each reads a live feed if the source configures one
and otherwise replays the stored log. Rerunning a job with the same `output` resumes it.
"""
