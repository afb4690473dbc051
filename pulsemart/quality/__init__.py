"""Data quality checks for raw responses and the built star schema."""
