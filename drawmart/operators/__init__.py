"""DataFrame → DataFrame steps of the warehouse: conform, price, expand, join, reconcile."""
