"""Readers and writers for raw exports, landed CSV files, data lake layers and scratch space."""
