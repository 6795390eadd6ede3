"""Reading the store tables and working with the session catalog."""
