"""Structured Streaming jobs.

Each job processes all available input, stores its checkpoint and output table in `output_dir`, and returns that table.
Rerunning with the same `output_dir` resumes from the checkpoint with exactly-once semantics. No job uses a watermark,
because sales and requests must be counted however late they arrive.
"""
