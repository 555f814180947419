"""Readers and writers: warehouse tables, report files, landed pages and snapshots."""
