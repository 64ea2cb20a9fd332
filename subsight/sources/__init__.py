"""Reading and loading the raw shop tables."""
