"""Structured Streaming versions of the jobs.

Each job stores its checkpoint in the same folder as its tables. Restarting a job on that folder
resumes from the checkpoint, and batch replays are idempotent. No job uses a watermark, so late
rows are never dropped.
"""
