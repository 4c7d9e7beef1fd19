"""Best sellers, the product catalog and prices."""
