"""Readers and writers: feed responses, the lake, the raw table, model tables, archives and topics."""
