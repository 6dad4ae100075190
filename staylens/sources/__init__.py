"""Readers and writers: input tables, landed CSV files, catalog namespaces and exports."""
