"""Test data, brute-force reference implementations of the jobs, and comparison helpers."""
