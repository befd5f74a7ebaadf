"""Data lake layers: raw Bronze documents, the flattened Silver table, Gold summaries and order history."""
