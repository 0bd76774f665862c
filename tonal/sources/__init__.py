"""Readers that turn delivered files and tables into typed DataFrames."""
