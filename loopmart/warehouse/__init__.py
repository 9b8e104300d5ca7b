"""Star schema tables and the DataFrame transformations that maintain them."""
