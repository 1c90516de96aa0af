"""Batch jobs that take input and output paths, chain operators, and write results and reports."""
