"""Dashboard datasets: serving copies of the Gold tables, keyed reporting tables and headline KPIs."""
