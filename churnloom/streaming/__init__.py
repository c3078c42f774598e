"""Structured Streaming jobs that update tables incrementally as input files arrive.

By default a job processes all available input and returns. When rerun with the same ``output_dir``, it resumes
from its checkpoint. If ``pace.every`` sets a trigger interval (such as ``"1 minute"``), it runs until stopped.
"""
