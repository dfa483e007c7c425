"""DataFrame operators: cleaning, de-duplication, ordering, star building, metrics and checks."""
