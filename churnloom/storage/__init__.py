"""File utilities and scratch space on storage shared by all executors."""
