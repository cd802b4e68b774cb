"""Models for ranking and clustering findings. Like the operators, they take DataFrames rather than paths."""
