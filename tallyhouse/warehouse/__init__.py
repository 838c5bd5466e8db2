"""The star schema on disk, and the jobs that build and load it."""
