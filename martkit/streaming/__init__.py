"""Structured Streaming jobs that incrementally update marts and aggregates as files arrive.

Each job takes a streaming DataFrame and a checkpoint directory, and returns the started query. By default
it processes all available data and stops; restarting with the same checkpoint resumes where it left off.
No job uses a watermark, because sales can arrive months late and must still be counted.
"""
