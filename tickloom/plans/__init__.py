"""Batch jobs that connect operators to their output tables and topics."""
