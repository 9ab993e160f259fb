"""Readers and writers: typed tables, raw archive lines, landed API pages, reports."""
