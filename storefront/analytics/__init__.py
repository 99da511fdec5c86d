"""Journey, traffic, customer, sales, logistics and inventory reports built on the models."""
