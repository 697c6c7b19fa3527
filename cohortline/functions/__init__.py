"""Column expressions shared by all operators. All are independent of the session time zone."""
