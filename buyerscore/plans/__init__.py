"""Idempotent, restartable batch jobs that chain operators between stored tables."""
