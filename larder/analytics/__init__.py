"""Analytics reports on markets, products, stores and customers."""
