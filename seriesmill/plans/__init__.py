"""Restartable batch jobs that chain operators and write their results."""
