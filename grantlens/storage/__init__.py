"""Storage for the tables and reports that jobs publish and downstream jobs read."""
