"""End-to-end jobs and reports, each a composition of operators over named tables."""
