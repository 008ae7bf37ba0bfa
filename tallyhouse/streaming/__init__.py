"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job takes a session, a source and an output location. By default it processes all available
files and returns its table. With a trigger interval in ``every`` (such as ``"30 seconds"``), it
keeps running. Progress is checkpointed under the output, so the same call resumes a stopped job.

No job uses a watermark, because ballots must be counted no matter how late they arrive.
"""
