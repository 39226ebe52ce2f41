"""Column expressions for cleaning, parsing and scoring. None of them triggers a shuffle."""
