"""Readers for the jobs' raw inputs, each with a declared schema."""
