"""Query plans: the order views and the reports built on them."""
