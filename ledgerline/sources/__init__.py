"""Readers and writers at the edges of the ledger: tables, the order API, receipt files."""
