"""Build and refresh the customer report data mart."""
