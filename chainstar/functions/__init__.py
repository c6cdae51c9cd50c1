"""Column expressions: text, dates, surrogate keys, business tiers and the measures."""
