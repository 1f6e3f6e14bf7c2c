"""Column expressions for the business rules: clock times, worked minutes, months, rates and CSV fields."""
