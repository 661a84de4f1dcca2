"""Structured Streaming jobs: landing, preview, de-duplication, current
state, anomalies, running totals, event-time windows and sessions.

Every job takes a streaming DataFrame plus output and checkpoint locations
and returns the started ``StreamingQuery``.  Checkpoints must live outside
the output folder.  ``run_to_end`` processes all available input and stops,
which is how bounded runs and tests drive them.
"""
