"""Streaming jobs that watch their input tables for new files and incrementally update an output table.

No job uses a watermark, so late data is never dropped and results do not depend on file order or batching.
A job restarted with the same output folder resumes from its checkpoint.
"""
