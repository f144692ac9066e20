"""Structured Streaming jobs.

Each job processes all available files and returns its result table. Rerunning a job with the
same ``output_dir`` resumes from its checkpoint.
"""
