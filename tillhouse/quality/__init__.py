"""Data quality checks, gates and audits. Each covers every file and row of its input, without sampling."""
