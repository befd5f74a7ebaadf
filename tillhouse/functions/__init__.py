"""Column expressions for money, timestamps, text and JSON.

All use built-in Spark functions and are independent of the session time zone.
"""
