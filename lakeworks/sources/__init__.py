"""Readers: named raw tables, files of every format the jobs use, the message log and lake tables."""
