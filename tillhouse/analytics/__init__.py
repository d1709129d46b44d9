"""Customer, product, market basket, clickstream and CDC analytics."""
