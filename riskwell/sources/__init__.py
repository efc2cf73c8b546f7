"""Readers and writers: delivered files, the warehouse, zones and JDBC."""
