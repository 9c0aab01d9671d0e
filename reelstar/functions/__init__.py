"""Column functions and small generators used by the warehouse loads."""
