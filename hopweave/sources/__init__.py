"""Readers and writers for raw input files, tables, graphs and models."""
