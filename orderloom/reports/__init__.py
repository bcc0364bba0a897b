"""Business reports built on the warehouse. All reports value orders at current product prices."""
