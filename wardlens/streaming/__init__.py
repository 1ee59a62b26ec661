"""Structured Streaming jobs that update tables incrementally as new data arrives.

Each run processes the data that has arrived since the previous run and then stops. Rerunning with the
same ``out_dir`` resumes from the checkpoint without losing or duplicating rows. Hospital records can
arrive months late, so no watermarks are used: results are independent of batching and arrival order.
"""
