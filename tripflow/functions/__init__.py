"""Column expressions shared by the operators (string, time, geo, hashing)."""
