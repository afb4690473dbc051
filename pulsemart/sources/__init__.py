"""Readers and writers for input tables, CSV deliveries and output table stores."""
