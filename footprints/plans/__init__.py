"""End-to-end jobs that read the named input tables from a folder."""
