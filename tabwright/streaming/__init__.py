"""Structured Streaming jobs that update their results incrementally as rows arrive.

Each ``start_`` function takes a streaming DataFrame and an output folder, which also holds its
checkpoint. When restarted on the same folder, a job resumes from the checkpoint with exactly-once
semantics. No job uses a watermark, because late data must be included no matter how late it arrives.
"""
