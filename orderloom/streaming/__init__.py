"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job resumes from a checkpoint kept with its tables in the storage directory. No job uses a
watermark, so late data is never dropped and results do not depend on arrival order or batching.
"""
