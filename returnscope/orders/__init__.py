"""Business rules for orders, implemented as DataFrame transformations."""
