"""Tests for the hopweave library."""
