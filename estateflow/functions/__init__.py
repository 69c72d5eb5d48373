"""Column expressions for the text, dates, numbers and URLs found on a listing site."""
