"""Writing to shared storage: scratch tables, file formats and atomic commits."""
