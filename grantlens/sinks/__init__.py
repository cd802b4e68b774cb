"""Output sinks: published tables, the quarantine and the CSV, HTML and text reports."""
