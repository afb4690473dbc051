"""Batch jobs that read their inputs, run a plan and write or report the results."""
