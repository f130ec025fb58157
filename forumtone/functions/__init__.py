"""Column expressions: text cleaning, hash buckets, time conversion, SQL session functions."""
