"""Column expressions: strict parsing of export text, calendar arithmetic and job flags."""
