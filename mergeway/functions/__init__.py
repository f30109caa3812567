"""Column expressions: time parsing and formatting, value cleaning, hashing, phones."""
