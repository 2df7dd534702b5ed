"""Structured Streaming jobs: incremental landings and continuously maintained results.

Every job reads deliveries with the file source (new files only, tracked in the
checkpoint), runs with ``trigger(availableNow=True)`` so a scheduled run processes
what has arrived and stops, and checkpoints in the lake so a stopped or failed
run resumes without loss or duplicates. ``max_files_per_trigger`` splits a large
backlog into bounded micro-batches.
"""
