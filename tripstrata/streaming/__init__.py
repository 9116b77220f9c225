"""Structured Streaming jobs that read raw files from a landing directory.

No job uses a watermark. Rows arrive months late and a few are dated decades ahead, so one bad timestamp would advance
the watermark far enough to drop all subsequent trips. Instead, state is either bounded by the study window or kept in
the output table itself, where each micro-batch reads only the affected months.
"""
