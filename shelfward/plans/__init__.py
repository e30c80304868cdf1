"""Pipelines built from the operators: the lazy planner and the jobs that publish results."""
