"""A PySpark lakehouse for e-commerce payment orders."""
