"""Inputs and outputs: corpus tables, text columns, stored key/value output,
plain text files, snapshot tables and file-system helpers."""
