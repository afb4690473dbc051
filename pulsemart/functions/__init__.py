"""Column expressions that turn raw answers into numbers, dates, categories and scores."""
