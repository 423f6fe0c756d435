"""End-to-end jobs that read stored input, write to an output path and return a report."""
