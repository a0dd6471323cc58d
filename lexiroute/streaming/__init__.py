"""Structured Streaming jobs: files land in a folder and each job keeps a table current.

Every job reads its landing folder with a declared schema, keeps progress and state in a
checkpoint folder (so a restarted job resumes without loss or double counting), and runs
with ``trigger(availableNow=True)`` so a scheduler can start it for whatever has landed.
Jobs whose output rows change over time (running counts, per-origin statistics) write
each micro-batch's changed rows under that batch's number with dynamic partition
overwrite, which makes a re-run of a batch replace rather than duplicate its output; the
read side keeps the row of the latest batch per key.
"""
