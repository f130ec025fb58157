"""DataFrame-to-DataFrame relational steps over comments, stories and labels."""
