"""Iterative algorithms and machine learning models for reviews, listings and their graphs."""
