"""Column helpers: the run clock, the blank rule and request payload fields."""
