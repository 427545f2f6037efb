"""The retail warehouse: business rules for sales, the star schema and its table loaders."""
