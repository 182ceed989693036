"""I/O for typed tables, text files, stored tables and scratch storage."""
