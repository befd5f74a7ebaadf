"""Models trained on order data. Predictive models are trained on historical data and evaluated on a later period."""
