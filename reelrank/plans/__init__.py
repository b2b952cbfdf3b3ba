"""End-to-end jobs.  Each takes a session and the folder holding the tables,
runs one task including its publishing steps, and returns its result."""
