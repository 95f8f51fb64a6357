"""Column expressions used inside jobs: CSV field splitting, text folding, JSON members."""
