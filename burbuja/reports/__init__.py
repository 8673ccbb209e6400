"""Reports on sales, locations, products and prices."""
