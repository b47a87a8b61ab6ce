"""End-to-end batch jobs that read the exports, transform them, and write or merge the results."""
