"""Scans and sinks: tables, text files with line numbers, block sets."""
