"""Materialized tables updated by Structured Streaming between planning runs.

Late data is always accepted, so there are no watermarks. Results do not depend on arrival order or
micro-batch boundaries.
"""
