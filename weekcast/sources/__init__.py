"""Readers and writers for the retail inputs and the job's result tables."""
