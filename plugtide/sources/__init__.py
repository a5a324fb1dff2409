"""Readers and writers: files, tables, brokers and document stores."""
