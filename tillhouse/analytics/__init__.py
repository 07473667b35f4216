"""Business reports on revenue, stores, products, baskets and warranty claims."""
