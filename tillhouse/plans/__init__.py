"""End-to-end pipelines that chain the data lake jobs in one Spark application."""
