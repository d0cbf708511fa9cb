"""Readers and writers: the landed tables, headed CSV reports, staged files, range exports."""
