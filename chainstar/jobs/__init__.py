"""Entry points: each job takes (spark, root) and reads the raw tables under root."""
