"""DataFrame -> DataFrame building blocks: dedup, cleaning, integrity, star, audits, sketches."""
