"""Business reports on margin, products, fulfilment, marketing and customers."""
