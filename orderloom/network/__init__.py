"""Graph analytics on the customer-craftsman order network."""
