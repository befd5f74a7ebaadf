"""Jobs that process the order service's logs of order creation requests and fetch attempts."""
