"""End-to-end jobs, one function per question, from raw tables to results."""
